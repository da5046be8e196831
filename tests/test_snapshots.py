"""Snapshot parsing, rejects, time stamping and the wire round trip."""

from __future__ import annotations

import datetime as dt
import json

from conftest import data_dir
from pyspark.sql import functions as F

from tickflow.plans import snapshots as SP
from tickflow.sources import snapshots as S
from tickflow.sources.topic import decoded_ticks

POLLS = "poll_id bigint, fetched_at timestamp, archived_at timestamp, status int, payload string"
COIN = {"name": "Asset 1 ", "symbol": "A1*", "id": 1, "uuid": "u1", "numberOfMarkets": 3, "volume": 10,
        "marketCap": 5000000000, "totalSupply": 100.0, "price": "1.25", "change": -0.5,
        "links": [{"name": "r", "type": "reddit", "url": "r1"}, {"name": "r2", "type": "reddit", "url": "r2"},
                  {"name": "g", "type": "github", "url": "g1"}]}


def polls(spark, payloads, fetched=None):
    base = dt.datetime(2024, 1, 1, 0, 0, 10)
    rows = []
    for i, p in enumerate(payloads):
        f = fetched[i] if fetched else base + dt.timedelta(seconds=10 * i)
        rows.append((i, f, f + dt.timedelta(seconds=1), 200, p))
    return spark.createDataFrame(rows, POLLS)


def doc(*coins):
    return json.dumps({"status": "success", "data": {"stats": {}, "coins": list(coins)}})


def test_usable_polls_and_rejects(spark):
    missing_price = {k: v for k, v in COIN.items() if k != "price"}
    # Made-up payloads for the test: error body, truncated text, empty coins.
    df = polls(spark, [doc(COIN, missing_price, dict(COIN, price=None), 7), "{}",
                       '{"status":"fail"}', doc(), '{"data": {"coins": [', None])
    parsed = S.parse_polls(df)
    coins = S.explode_coins(parsed)
    ticks = {r["position"]: r for r in S.coin_ticks(coins).collect()}
    assert sorted(ticks) == [0, 2]
    assert ticks[0]["price"] == 1.25 and ticks[0]["name_coin"] == "Asset 1 " and ticks[0]["market_cap"] == 5000000000
    assert ticks[2]["price"] is None
    rejects = S.poll_rejects(parsed).unionByName(S.coin_rejects(coins)).collect()
    got = {(r["poll_id"], r["position"]): (r["reason"], r["missing_keys"]) for r in rejects}
    assert got[(0, 1)] == ("missing_keys", ["price"])
    assert got[(0, 3)][1] == ["name", "symbol", "id", "uuid", "numberOfMarkets", "volume", "marketCap",
                              "totalSupply", "price", "change"]
    assert {k[0] for k, v in got.items() if v[0] == "bad_snapshot"} == {1, 2, 4, 5}
    assert (3, None) not in got


def test_timestamps_round_half_to_even(spark):
    t = dt.datetime(2024, 1, 1)
    fetched = [t + dt.timedelta(seconds=10.5), t + dt.timedelta(seconds=11.5), t + dt.timedelta(seconds=12.4999)]
    df = polls(spark, [doc(COIN)] * 3, fetched)
    got = sorted(r["timestamp"] for r in S.coin_ticks(S.explode_coins(S.parse_polls(df))).collect())
    assert got == [t + dt.timedelta(seconds=s) for s in (10, 12, 12)]


def test_catalogue_takes_newest_usable_poll_and_first_links(spark):
    newer = dict(COIN, symbol="B2", id=2)
    df = polls(spark, [doc(COIN), doc(newer, dict(COIN, links=None)), "{}"])
    cat = S.catalogue(df).orderBy("position").collect()
    assert [r["symbol_coin"] for r in cat] == ["B2", "A1*"]
    assert cat[1]["links"] is None and len(cat[0]["links"]) == 3


def test_published_messages_decode_back_to_the_ingested_ticks(spark):
    root = data_dir("sf0.001")
    ingested = SP.snapshot_ingest(spark, root)
    wire = SP.tick_publish(spark, root)
    records = wire.select(
        F.col("poll_id").cast("string").alias("topic"), F.lit(0).alias("partition"),
        F.col("position").cast("bigint").alias("offset"),
        F.current_timestamp().alias("publish_time"), "key", "value", "poll_id", "position")
    back = decoded_ticks(records).drop("topic", "partition", "offset", "publish_time")
    cols = ingested.columns
    a = sorted(tuple(r) for r in ingested.select(*cols).collect())
    b = sorted(tuple(r) for r in back.select(*cols).collect())
    assert a == b and len(a) > 0
    keys = wire.select(F.col("key").cast("string").alias("k")).join(
        ingested.select(F.col("symbol_coin").alias("k")), "k", "left_anti")
    assert keys.count() == 0


def test_catalogue_falls_back_to_older_polls(spark):
    t = dt.datetime(2024, 1, 1)
    fetched = [t, t + dt.timedelta(days=3), t + dt.timedelta(days=3, seconds=5)]
    # Made-up archive: only the oldest poll is usable, the recent ones are errors.
    df = polls(spark, [doc(COIN), '{"status":"fail"}', doc()], fetched)
    cat = S.catalogue(df).collect()
    assert [r["symbol_coin"] for r in cat] == ["A1*"]


def test_landed_response_files_feed_the_snapshot_jobs(spark):
    import os
    import uuid

    from tickflow.session import checkpoint_root

    folder = f"{checkpoint_root(spark)}/landed-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    # Made-up API responses for the test: one good, one error body.
    with open(f"{folder}/poll-1.json", "w") as fh:
        fh.write(doc(COIN, dict(COIN, symbol="B2", id=2)))
    with open(f"{folder}/poll-2.json", "w") as fh:
        fh.write('{"status":"fail","type":"RATE_LIMIT_EXCEEDED"}')
    polls_df = S.read_landed_responses(spark, folder)
    parsed = S.parse_polls(polls_df)
    assert sorted(r["usable"] for r in parsed.collect()) == [False, True]
    ticks = S.coin_ticks(S.explode_coins(parsed)).collect()
    assert sorted(r["symbol_coin"] for r in ticks) == ["A1*", "B2"]


def test_payloads_that_are_not_one_json_object_are_unusable(spark):
    from tickflow.sources.snapshots import parse_polls

    # Made-up payloads that a lenient reader would accept.
    good = '{"data":{"coins":[{"id":1}]}}'
    values = [good, good + good, good.replace('"', "'"), good + " junk }", good[:-1], '{"data":{"coins":{}}}', "{}", None]
    polls = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "poll_id bigint, payload string")
    assert [r.poll_id for r in parse_polls(polls).where("usable").collect()] == [0]


def test_an_asset_with_a_repeated_key_costs_only_itself(spark):
    # Made-up payloads: one asset repeats its name, one a key within its links.
    good, text = doc(COIN), json.dumps(COIN)
    twice = text[:-1] + ', "name": "Asset 2", "price": null}'
    within = text.replace('"type": "github"', '"type": "github", "type": "twitter"')
    payload = good.replace(text, f"{text}, {twice}, {within}, 7, null")
    parsed = S.parse_polls(polls(spark, [payload, good]))
    ticks = {(r.poll_id, r.position): r for r in S.coin_ticks(S.explode_coins(parsed)).collect()}
    assert {(0, 0), (0, 1), (1, 0)} <= set(ticks)
    assert (ticks[0, 1].name_coin, ticks[0, 1].price, ticks[0, 1].symbol_coin) == ("Asset 2", None, "A1*")
    assert ticks[0, 0].price == 1.25
    rejects = {(r.poll_id, r.position) for r in S.coin_rejects(S.explode_coins(parsed)).collect()}
    assert set(ticks) | rejects == {(0, k) for k in range(5)} | {(1, 0)} and not set(ticks) & rejects


def test_copies_of_polls_are_left_out_without_moving_payloads(spark, tmp_path):
    rows = polls(spark, [doc(COIN), doc(dict(COIN, id=2)), "{}", None])
    rows.union(rows.where("poll_id < 3")).union(rows.where("poll_id = 1")).repartition(3).write.parquet(str(tmp_path / "polls"))
    table = spark.read.parquet(str(tmp_path / "polls"))
    found = S.distinct_polls(table)
    assert sorted(r.poll_id for r in found.collect()) == [0, 1, 2, 3]
    assert found.columns == table.columns
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.poll_id for r in S.distinct_polls(rows.union(rows)).collect()) == [0, 1, 2, 3]
