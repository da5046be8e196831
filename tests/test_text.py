"""Number rendering for cards and exported responses."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickflow.functions.numtext import fixed_decimals, plain_decimal, short_decimal

VALUES = [1e-5, 123456789012.0, 0.30000000000000004, 1e21, 0.002, 5.0, 1e7, 28475829187.0, -0.58,
          -1.5e-7, 0.0, 2.000005, 123.456, 4206.5936645878, 2e23]


@pytest.fixture(scope="module")
def rendered(spark):
    df = spark.createDataFrame([(v,) for v in VALUES] + [(None,)], "x double")
    return df.select("x", plain_decimal(F.col("x")).alias("p"),
                     fixed_decimals(F.coalesce(F.col("x"), F.lit(0.0))).alias("f")).collect()


def test_plain_decimal_reads_back_exactly_and_has_no_exponent(rendered):
    for r in rendered:
        if r.x is None:
            assert r.p is None
            continue
        assert "E" not in r.p and "e" not in r.p
        assert Decimal(r.p) == Decimal(repr(r.x))
        assert not (("." in r.p) and r.p.endswith("0"))
        assert not r.p.endswith(".")


def test_five_decimals_round_half_up(rendered):
    got = {r.x: r.f for r in rendered}
    assert got[2.000005] == "2.00001"
    assert got[None] == "0.00000"
    assert got[123.456] == "123.45600"
    assert got[4206.5936645878] == "4206.59366"


def test_amounts_are_rounded_once_at_any_size(spark):
    values = [2.0000049999999, 2.000005, 1e27, -0.5, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r["f"] for r in df.orderBy("i").select(fixed_decimals(F.col("x")).alias("f")).collect()]
    assert got == ["2.00000", "2.00001", "1000000000000000000000000000.00000", "-0.50000", None]


@pytest.mark.parametrize("value, text", [
    (0.0020563258414468565, "0.0020563258414468565"),
    (1.5e-19, "0.00000000000000000015"),
    (5e-324, "0." + "0" * 323 + "5"),
    (-1.2e-310, "-0." + "0" * 309 + "12"),
    (1e37, "1" + "0" * 37),
    (-1.7976931348623157e308, "-17976931348623157" + "0" * 292),
    (9007199254740993.0, "9007199254740992"),
    (-0.0, "0"), (0.0, "0"), (100.0, "100"), (-12.5, "-12.5"), (None, None),
])
def test_plain_text_of_any_size(spark, value, text):
    row = spark.createDataFrame([(value,)], "x double").select(plain_decimal(F.col("x")).alias("s")).first()
    assert row.s == text
    assert value is None or float(row.s) == value


def test_plain_text_equals_the_shortest_of_random_doubles(spark):
    import random
    import struct

    rng = random.Random(4)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)] + [rng.lognormvariate(0, 9) for _ in range(3000)]
    values = [v for v in values if v == v and abs(v) != float("inf")]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_decimal(F.col("x")).alias("s")).collect()
    for r in rows:
        assert float(r.s) == r.x and "e" not in r.s.lower()
        assert len(r.s.lstrip("-0.").replace(".", "").rstrip("0")) <= len(repr(r.x).split("e")[0].lstrip("-0.").replace(".", "").rstrip("0"))


def test_short_text_has_at_most_18_fraction_digits(spark):
    df = spark.createDataFrame([(0.0020563258414468565,), (1.5e-19,), (2e-18,), (1e30,), (None,)], "x double")
    assert [r.s for r in df.select(short_decimal(F.col("x")).alias("s")).collect()] == ["0.002056325841446857", "0", "0.000000000000000002", "1" + "0" * 30, None]
