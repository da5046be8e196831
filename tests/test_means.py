"""The three means on hand-built windows, their edge cases and their laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions import means as M
from tickflow.operators import windows as Wn

BASE = dt.datetime(2024, 1, 1, 0, 50, 0)  # epoch second 1704070200, a multiple of 300

TICK_SCHEMA = ("topic string, partition int, offset bigint, symbol_coin string, "
               "timestamp timestamp, price double")


def ticks_df(spark, rows):
    """rows: (symbol, seconds after BASE, price); each row gets its own address."""
    data = [("t", 0, i, s, BASE + dt.timedelta(seconds=sec), p) for i, (s, sec, p) in enumerate(rows)]
    return spark.createDataFrame(data, TICK_SCHEMA)


CASES = [
    ([1.0, 2.0, 4.0], 7 / 3, 2.0, 12 / 7),
    ([3.5], 3.5, 3.5, 3.5),
    ([20000.0] * 1000, 20000.0, 20000.0, 20000.0),
    ([0.002] * 1000, 0.002, 0.002, 0.002),
    ([2.0, None, 8.0], 5.0, 4.0, 3.2),
    ([None], None, None, None),
    ([0.0, 4.0], 2.0, 0.0, 0.0),
    ([-2.0, 8.0], 3.0, None, None),
    ([2.0, 2.0, 8.0], 4.0, 32 ** (1 / 3), 8 / 3),
]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


@pytest.mark.parametrize("prices,a,g,h", CASES)
def test_plain_and_pane_means_agree_on_edge_cases(spark, prices, a, g, h):
    df = ticks_df(spark, [("S", 1, p) for p in prices])
    plain = df.groupBy("symbol_coin").agg(*M.mean_columns(F.col("price"))).first()
    tumbling = Wn.tumbling_means(df, 60).first()
    for row in (plain, tumbling):
        assert close(row["arithmetic_mean"], a)
        assert close(row["geometric_mean"], g)
        assert close(row["harmonic_mean"], h)


def test_single_tick_lies_in_ten_windows(spark):
    df = ticks_df(spark, [("S", 3000 - 3000 + 0, 5.0)])
    out = Wn.sliding_means(df).orderBy("end_time").collect()
    ends = [(r["end_time"] - BASE).total_seconds() for r in out]
    assert ends == [30 * k for k in range(1, 11)]
    assert all(r["arithmetic_mean"] == 5.0 for r in out)


def test_record_copies_count_once_but_resends_count_twice(spark):
    rows = [("t", 0, 1, "S", BASE, 2.0), ("t", 0, 1, "S", BASE, 2.0),  # an archive copy
            ("t", 0, 2, "S", BASE, 2.0),  # a resend at a new offset
            ("t", 0, 3, "S", BASE, 8.0)]
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    row = Wn.sliding_means(df).first()
    assert close(row["arithmetic_mean"], 4.0)
    assert close(row["harmonic_mean"], 8 / 3)


def test_symbols_compare_verbatim(spark):
    df = ticks_df(spark, [("S07", 1, 1.0), ("S07*", 1, 3.0), ("s07", 1, 5.0), ("S07 ", 1, 7.0)])
    out = {r["symbol_coin"]: r["arithmetic_mean"] for r in Wn.symbol_means(df).collect()}
    assert out == {"S07": 1.0, "S07*": 3.0, "s07": 5.0, "S07 ": 7.0}


def test_tumbling_300_equals_the_sliding_window_of_same_bounds(spark):
    rows = [("A", s, 1.0 + (s % 7)) for s in range(0, 900, 11)] + [("B", s, 100.0 / (1 + s % 5)) for s in range(0, 900, 17)]
    df = ticks_df(spark, rows)
    tumble = {(r["symbol_coin"], r["start_time"]): r for r in Wn.tumbling_means(df, 300).collect()}
    slide = {(r["symbol_coin"], r["start_time"]): r for r in Wn.sliding_means(df).collect()}
    assert tumble
    for k, r in tumble.items():
        for c in M.MEAN_COLUMNS:
            assert close(r[c], slide[k][c])


def test_window_tick_counts_sum_to_ten_per_tick(spark):
    rows = [("A", s, 1.0 if s % 3 else None) for s in range(0, 400, 7)]
    df = ticks_df(spark, rows)
    counts = Wn.window_tick_counts(df).agg(F.sum("ticks"), F.sum("priced")).first()
    assert counts[0] == 10 * len(rows)
    assert counts[1] == 10 * sum(1 for r in rows if r[2] is not None)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=0.001, max_value=50000, allow_nan=False), min_size=1, max_size=40),
       st.floats(min_value=0.01, max_value=100))
def test_mean_order_and_scaling_laws(spark, prices, c):
    df = ticks_df(spark, [("S", i % 30, p) for i, p in enumerate(prices)])
    scaled = ticks_df(spark, [("S", i % 30, p * c) for i, p in enumerate(prices)])
    a = Wn.tumbling_means(df, 60).first()
    b = Wn.tumbling_means(scaled, 60).first()
    assert a["arithmetic_mean"] >= a["geometric_mean"] * (1 - 1e-12)
    assert a["geometric_mean"] >= a["harmonic_mean"] * (1 - 1e-12)
    for col in M.MEAN_COLUMNS:
        assert math.isclose(b[col], a[col] * c, rel_tol=1e-9)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [("A", s, 1.0 + s % 13) for s in range(0, 1200, 3)]
    df = ticks_df(spark, rows)
    one = sorted(Wn.sliding_means(df.coalesce(1)).collect())
    many = sorted(Wn.sliding_means(df.repartition(7)).collect())
    assert len(one) == len(many)
    for x, y in zip(one, many):
        for c in M.MEAN_COLUMNS:
            assert close(x[c], y[c]) or math.isclose(x[c], y[c], rel_tol=1e-12)
