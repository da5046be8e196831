"""Backward as-of join: for each left row, the newest right row of the same
key at or before the left row's time.

Spark has no as-of join operator, so this one is composed of a union, a
window and an equi-join, and it is written to stay balanced when one key
holds a large share of the rows:

0. Right rows are reduced to the greatest-order row per key and time (the
   only one that can match), partly map-side.
1. Rows of both sides, in the order of key and time, are cut into ranges of about
   equal row count: a key with many rows on either side gets many ranges. Left and
   right rows are unioned and ordered inside ``(key, range)``; ``last(right,
   ignorenulls)`` over the rows up to the current one gives each left row its newest
   right row of the same range. No partition ever holds a whole key.
2. The newest right row of a key's earlier ranges is carried over their borders on a
   small table (one row per key and range) and joined back on ``(key, range)``.

No pairs are generated and nothing is broadcast: the join back reuses the
partitioning of step 1 and shuffles only the small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


ROWS_PER_CUT = 20
KEY_RANGES = 1 << 18
TICKS_PER_KEY = 1 << 35  # of 2**17 microseconds each, from 1970 to 2112


def even_cuts(places: DataFrame, parts: int) -> list[float]:
    """Borders that cut the only column of ``places`` into ``parts`` ranges of about equal row count.

    They come from a random sample of ``ROWS_PER_CUT`` rows for each range. The ends are
    infinite, and there is at least one border between them.
    """
    sample = places.toDF("place").where("place is not null").orderBy(F.rand(7)).limit(ROWS_PER_CUT * parts).toArrow()
    values = sorted(sample["place"].to_pylist())
    cuts = {float(values[len(values) * k // parts]) for k in range(1, parts)} if values else set()
    return [float("-inf"), *sorted(cuts or {0.0}), float("inf")]


def time_splits(df: DataFrame, time_col: str, parts: int) -> list[float]:
    """Split points (epoch micros) cutting ``df`` into ``parts`` time buckets of about equal row count."""
    return even_cuts(df.select(_micros(time_col).cast("double")), parts)


def _place(keys: list[str]) -> Column:
    """A number that orders rows by a hash of their key, then by time; exact as a double."""
    ticks = F.least(F.greatest(F.shiftright("_t", 17), F.lit(0)), F.lit(TICKS_PER_KEY - 1))
    return (F.pmod(F.xxhash64(*keys), F.lit(KEY_RANGES)) * F.lit(TICKS_PER_KEY) + ticks).cast("double")


def _in_ranges(df: DataFrame, keys: list[str], cuts: list[float] | None, bucket_seconds: int) -> DataFrame:
    """Adds ``_b``: the range of ``_t``, rising with time within a key."""
    if cuts is None:
        size = F.lit(bucket_seconds * 1000000)
        return df.withColumn("_b", F.col("_t") - F.pmod(F.col("_t"), size))
    from pyspark.ml.feature import Bucketizer

    placed = df.withColumn("_td", F.coalesce(_place(keys), F.lit(float("-inf"))))
    ranged = Bucketizer(splits=cuts, inputCol="_td", outputCol="_bd").transform(placed)
    return ranged.withColumn("_b", F.col("_bd").cast("bigint")).drop("_td", "_bd")


def asof_join(left: DataFrame, right: DataFrame, on: list[str], left_time: str, right_time: str,
              right_cols: list[str], order_cols: tuple[str, ...] = (), bucket_seconds: int = 3600,
              prefix: str = "", buckets: int | None = None) -> DataFrame:
    """Left rows with ``right_cols`` of the newest right row of the same ``on``
    keys whose ``right_time <= left_time`` (NULLs when there is none).

    ``order_cols`` break ties between right rows of equal time (greatest
    wins). Left rows with a NULL key or time get NULLs. Output columns are the
    left columns plus ``prefix + c`` for each right column.

    Ranges are ``bucket_seconds`` long, or, with ``buckets``, all rows of both
    sides are cut into that many ranges of about equal row count. Both inputs
    are then read once more for a sample.
    """
    lcols = left.columns
    payload_fields = [F.col(c).alias(c) for c in right_cols]

    r = right.where(F.col(right_time).isNotNull())
    for k in on:
        r = r.where(F.col(k).isNotNull())
    r = r.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(on)],
        _micros(right_time).alias("_t"),
        F.struct(*[F.col(c) for c in order_cols]).alias("_o") if order_cols else F.lit(0).alias("_o"),
        F.struct(*payload_fields).alias("_p"),
    )
    keys = [f"_k{i}" for i in range(len(on))]
    l = left.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(on)],
        _micros(left_time).alias("_t"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
    )
    cuts = even_cuts(l.select(_place(keys)).union(r.select(_place(keys))), buckets) if buckets else None
    r = _in_ranges(r, keys, cuts, bucket_seconds)
    # Only the greatest-order row of each (key, time) can ever match. Keeping
    # just that row first is exact, and its top-1 runs partly map-side, so a
    # right row repeated many times never reaches one task whole.
    r = r.withColumn("_rk", F.row_number().over(
        Window.partitionBy(*keys, "_t").orderBy(F.col("_o").desc()))
    ).where(F.col("_rk") == 1).drop("_rk")

    l = _in_ranges(l, keys, cuts, bucket_seconds)
    payload_type = r.schema["_p"].dataType
    left_type = l.schema["_l"].dataType
    order_type = r.schema["_o"].dataType

    tagged = r.select(*keys, "_b", "_t", F.lit(0).alias("_side"), "_o", "_p",
                      F.lit(None).cast(left_type).alias("_l")).unionByName(
        l.select(*keys, "_b", "_t", F.lit(1).alias("_side"), F.lit(None).cast(order_type).alias("_o"),
                 F.lit(None).cast(payload_type).alias("_p"), "_l"))

    inside = Window.partitionBy(*keys, "_b").orderBy("_t", "_side", "_o").rowsBetween(
        Window.unboundedPreceding, 0)
    matched = tagged.withColumn("_m", F.last("_p", ignorenulls=True).over(inside)).where(F.col("_side") == 1)

    # Newest right row of each (key, bucket), then carried to later buckets.
    tops = r.groupBy(*keys, "_b").agg(F.max_by("_p", F.struct("_t", "_o")).alias("_top"))
    # Every (key, bucket) holding a left row asks for a carry; computed from
    # the left rows alone, so the windowed union is not evaluated twice.
    wanted = l.select(*keys, "_b").distinct()
    steps = tops.select(*keys, "_b", F.lit(1).alias("_side"), "_top").unionByName(
        wanted.select(*keys, "_b", F.lit(0).alias("_side"), F.lit(None).cast(payload_type).alias("_top")))
    earlier = Window.partitionBy(*keys).orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carry = steps.withColumn("_c", F.last("_top", ignorenulls=True).over(earlier)).where(
        F.col("_side") == 0).select(*keys, "_b", "_c")

    # The matched rows are already partitioned and sorted by (key, bucket)
    # from the window above; a sort-merge join reuses that and shuffles only
    # the small carry table.
    joined = matched.hint("merge").join(carry, [*keys, "_b"], "left")
    best = F.coalesce(F.col("_m"), F.col("_c"))
    return joined.select(
        *[F.col(f"_l.{c}").alias(c) for c in lcols],
        *[best[c].alias(prefix + c) for c in right_cols],
    )
