"""A symbol holding a third of all ticks must not land in one task."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.operators import windows as Wn
from tickflow.sources.topic import distinct_records

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture()
def hot_ticks(spark):
    # Made-up ticks: symbol HOT carries a third of the rows over three hours.
    rows = []
    for i in range(30000):
        symbol = "HOT" if i % 3 == 0 else f"S{i % 47}"
        rows.append(("t", i % 4, i, symbol, T0 + dt.timedelta(seconds=(i * 7919) % 10800), 1.0 + i % 13))
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, symbol_coin string, "
                                       "timestamp timestamp, price double")


def shares(df) -> list[float]:
    counts = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    total = sum(counts)
    return sorted((c / total for c in counts), reverse=True)


def test_pane_clustering_spreads_the_hot_symbol(spark, hot_ticks):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        by_symbol = hot_ticks.repartition(16, "symbol_coin")
        assert shares(by_symbol)[0] >= 1 / 3
        pane_rows = Wn.pane_partials(hot_ticks, 30, True, 3600)
        assert shares(pane_rows)[0] < 0.12
        assert Wn.sliding_means(hot_ticks).where("symbol_coin = 'HOT'").count() == 360 + 9
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def shuffle_writes(df) -> list[int]:
    df.collect()
    found = []

    def walk(node):
        if "ShuffleExchangeExec" in node.getClass().getName():
            found.append(node.metrics().get("shuffleRecordsWritten").get().value())
        children = node.children().iterator()
        while children.hasNext():
            walk(children.next())

    walk(df._jdf.queryExecution().executedPlan())
    return found


def test_a_record_copied_a_third_of_the_time_is_collapsed_map_side(spark):
    # Made-up archive: one record repeated 10,000 times among 20,000 others.
    rows = [("t", 0, 0, "HOT", T0, 1.0)] * 10000
    rows += [("t", 1, i, f"S{i % 31}", T0 + dt.timedelta(seconds=i % 7200), 2.0) for i in range(20000)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, symbol_coin string, "
                                     "timestamp timestamp, price double").repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = distinct_records(df)
        writes = shuffle_writes(out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert out.count() == 20001
    # The de-duplicating shuffle carries at most one copy per map task.
    assert min(writes) <= 20000 + 8


def test_equal_count_time_buckets_split_a_concentrated_hot_key(spark):
    from tickflow.operators.asof import time_splits
    from tickflow.operators.latest import _with_time_bucket

    # Made-up rows: key HOT holds a third of them, all within ten minutes.
    rows = [("HOT", T0 + dt.timedelta(seconds=i % 600)) for i in range(10000)]
    rows += [(f"K{i % 40}", T0 + dt.timedelta(seconds=(i * 37) % 86400)) for i in range(20000)]
    df = spark.createDataFrame(rows, "k string, timestamp timestamp")

    def top_share(frame):
        counts = [r["count"] for r in frame.groupBy("k", "_b").count().collect()]
        return max(counts) / sum(counts)

    assert top_share(_with_time_bucket(df, 3600, None)) >= 1 / 3
    assert top_share(_with_time_bucket(df, 3600, time_splits(df, "timestamp", 32))) < 0.06


def test_rows_that_ask_for_one_symbol_between_two_ticks_are_spread(spark):
    from tickflow.operators.asof import _in_ranges, _place, asof_join, even_cuts

    # Made-up requests: a third of them ask for one symbol, which ticked twice.
    asked = [(i, "HOT" if i % 3 == 0 else f"S{i % 40}", T0 + dt.timedelta(seconds=i % 7200)) for i in range(20000)]
    ticks = [("HOT", T0 - dt.timedelta(seconds=1), 1.0), ("HOT", T0 + dt.timedelta(seconds=7000), 2.0)]
    ticks += [(f"S{k}", T0 + dt.timedelta(seconds=k), float(k)) for k in range(40)]
    left = spark.createDataFrame(asked, "n int, k string, at timestamp")
    right = spark.createDataFrame(ticks, "k string, t timestamp, v double")
    rows = left.select("k", F.unix_micros("at").alias("_t"))
    counts = [r["count"] for r in _in_ranges(rows, ["k"], even_cuts(rows.select(_place(["k"])), 32), 0).groupBy("k", "_b").count().collect()]
    assert max(counts) / sum(counts) < 0.06 and len(counts) <= 32 + 41
    found = {r.n: r._v for r in asof_join(left, right, ["k"], "at", "t", ["v"], prefix="_", buckets=32).collect()}
    newest = {k: [(t, v) for symbol, t, v in ticks if symbol == k] for _, k, _ in asked}
    for n, k, at in asked:
        assert found[n] == max(((t, v) for t, v in newest[k] if t <= at), default=(None, None))[1]
