"""Decoding raw topic records: typed fields, rejects and their reasons."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from tickflow.sources.topic import decode_records, decoded_ticks, record_rejects

SCHEMA = "topic string, partition int, offset bigint, publish_time timestamp, key binary, value binary"
GOOD = {
    "name_coin": "Asset 7", "symbol_coin": "S07*", "id": 7, "uuid": "-a_B3", "number_of_markets": 12,
    "volume": 5000000000, "market_cap": 100000000, "total_supply": 8000000, "price": "12.5",
    "percent_change_24hr": -1.25, "timestamp": 1704067200,
}


def records(spark, values):
    t = dt.datetime(2024, 1, 1)
    rows = [("ticks", 0, i, t, None, v if v is None or isinstance(v, bytes) else v.encode("utf-8"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def with_(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_good_record_decodes_every_field(spark):
    row = decoded_ticks(records(spark, [json.dumps(GOOD)])).first()
    assert row["symbol_coin"] == "S07*" and row["price"] == 12.5 and row["volume"] == 5000000000
    assert row["total_supply"] == 8000000.0 and row["percent_change_24hr"] == -1.25
    assert row["timestamp"] == dt.datetime(2024, 1, 1)


def test_reject_reasons(spark):
    # Made-up broken records for the test.
    values = [None, "{}", '{"name_coin": "x", "pri', b"\xff\xfe{}", '["not", "an", "object"]',
              '"text"', with_(timestamp=1704067200.0), with_(symbol_coin=KeyError), with_(symbol_coin=None),
              with_(symbol_coin=5), with_(timestamp="1704067200"), json.dumps(GOOD) + " junk"]
    got = {r["offset"]: r["reason"] for r in record_rejects(records(spark, values)).collect()}
    assert got == {0: "null_value", 1: "no_key", 2: "unreadable", 3: "unreadable", 4: "unreadable",
                   5: "unreadable", 6: "no_key", 7: "no_key", 8: "no_key", 9: "no_key", 10: "no_key",
                   11: "unreadable"}


def test_only_one_whole_json_object_is_a_tick(spark):
    # Made-up values that a lenient reader would take for ticks.
    good = json.dumps(GOOD)
    values = [good + good, good + " junk }", good + "," + good, good.replace('"', "'"), good[:-9], "", "null", f"[{good}]",
              good.replace("5000000000", "NaN")]
    got = {r["offset"]: r["reason"] for r in record_rejects(records(spark, values)).collect()}
    assert got == {i: "unreadable" for i in range(len(values))}
    assert decoded_ticks(records(spark, [f" \n{good}\t "])).count() == 1


def test_timestamps_after_year_9999_are_ticks(spark):
    ticks = decoded_ticks(records(spark, [with_(timestamp=1704067200000)]))
    assert ticks.select(F.unix_seconds("timestamp")).first()[0] == 1704067200000


def test_field_forms(spark):
    values = [with_(price="x"), with_(price="NaN"), with_(price=""), with_(price="n/a"), with_(price=2.5),
              with_(price="1.5e+01"), with_(price=None), with_(price=KeyError), with_(volume=1.5),
              with_(volume="7"), with_(market_cap=None), with_(extra="ignored"), with_(price="-3"),
              with_(name_coin=5)]
    out = {r["offset"]: r for r in decoded_ticks(records(spark, values)).collect()}
    assert [out[i]["price"] for i in range(8)] == [None, None, None, None, 2.5, 15.0, None, None]
    assert out[8]["volume"] is None and out[8]["price"] == 12.5
    assert out[9]["volume"] is None and out[9]["id"] == 7
    assert out[10]["market_cap"] is None
    assert out[11]["price"] == 12.5
    assert out[12]["price"] == -3.0
    assert out[13]["name_coin"] is None and out[13]["symbol_coin"] == "S07*"


def test_ticks_and_rejects_partition_the_records(spark):
    values = [json.dumps(GOOD), None, "{}", with_(price="x"), "[1]"]
    df = records(spark, values).unionByName(records(spark, values))  # exact copies of every record
    decoded = decode_records(df)
    assert decoded_ticks(df).count() == 2
    assert record_rejects(df).count() == 3
    assert decoded.count() == 10
