"""Keyed-table reads: last write wins, newest row per symbol, history order.

Ranking uses ``row_number() == 1`` over a window, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: every task keeps only its own
best row per key, so a symbol holding a large share of all rows is reduced
map-side before it reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timecols import floor_to
from tickflow.settings import DEFAULT_WINDOWS, WindowSettings

STORE_KEY = ("symbol_coin", "timestamp")
WRITE_ORDER = ("batch_id", "seq")


def top1(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[Column]) -> DataFrame:
    """One row per key: the first row by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def last_write_wins(log: DataFrame, key=STORE_KEY, order=WRITE_ORDER) -> DataFrame:
    """One row per key: the row written last (greatest ``batch_id``, then ``seq``).

    Exact repeated rows collapse into one. ``dropDuplicates`` is not used on
    purpose: it keeps an arbitrary row of each key.
    """
    return top1(log, list(key), [F.col(c).desc() for c in order])


def newest_per_symbol(resolved: DataFrame, time_col: str = "timestamp",
                      tie_breakers: tuple[str, ...] = WRITE_ORDER) -> DataFrame:
    """Each symbol's row with the greatest time, however old."""
    order = [F.col(time_col).desc()] + [F.col(c).desc() for c in tie_breakers if c in resolved.columns]
    return top1(resolved, ["symbol_coin"], order)


def latest_ticks(log: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Newest resolved tick per symbol (optionally with ``timestamp <= as_of``).

    The resolved row of a symbol's newest key is its row with the greatest
    ``(timestamp, batch_id, seq)``, so one ranking does both steps.
    """
    if as_of is not None:
        log = log.where(F.col("timestamp") <= as_of)
    return newest_per_symbol(log, "timestamp", WRITE_ORDER)


def latest_tick_for_symbol(log: DataFrame, symbol: str) -> DataFrame:
    """The newest resolved tick of one symbol, compared verbatim; zero or one row."""
    one = log.where(F.col("symbol_coin") == F.lit(symbol))
    return one.orderBy(F.col("timestamp").desc(), F.col("batch_id").desc(), F.col("seq").desc()).limit(1)


def newest_windows(means: DataFrame) -> DataFrame:
    """For every symbol, its window with the greatest end time."""
    return newest_per_symbol(means, "end_time", ())


def last_closed_window(means: DataFrame, as_of, symbol: str | None = None,
                       settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """Windows ending exactly at ``as_of`` floored to the slide; no fallback.

    ``as_of`` is a timestamp literal or column. A symbol without that window
    gives no row, even if an older one exists.
    """
    if not isinstance(as_of, Column):
        as_of = F.lit(as_of).cast("timestamp")
    out = means.where(F.col("end_time") == floor_to(as_of, settings.slide))
    if symbol is not None:
        out = out.where(F.col("symbol_coin") == F.lit(symbol))
    return out


def _bucket(ts_col: str, seconds: int) -> Column:
    s = F.unix_seconds(ts_col)
    return s - F.pmod(s, F.lit(seconds))


def _with_time_bucket(df: DataFrame, bucket_seconds: int, splits: list[float] | None) -> DataFrame:
    """Adds ``_b``, a time bucket rising with ``timestamp``: fixed-length, or
    cut at ``splits`` (epoch micros) for buckets of about equal row count."""
    if splits is None:
        return df.withColumn("_b", _bucket("timestamp", bucket_seconds))
    from pyspark.ml.feature import Bucketizer

    timed = df.withColumn("_td", F.unix_micros("timestamp").cast("double"))
    out = Bucketizer(splits=splits, inputCol="_td", outputCol="_bd").transform(timed)
    return out.withColumn("_b", F.col("_bd").cast("bigint")).drop("_td", "_bd")


def symbol_history(log: DataFrame, bucket_seconds: int = 3600, resolve: bool = True,
                   splits: list[float] | None = None, columns: tuple[str, ...] = ("price",)) -> DataFrame:
    """Each symbol's ticks with ``recency`` 1 for the newest timestamp.

    A plain rank over each symbol would put a hot symbol in one task. Instead
    the write log is resolved (last write wins), the rows are hash-partitioned
    on ``(symbol, time bucket)`` and ranked inside those partitions, and each
    bucket adds the number of keys in the symbol's later buckets, taken from a
    small per-bucket count table. With ``resolve=False`` the input must already
    hold one row per key.
    """
    if resolve:
        # Last write wins first: its top-1 runs partly map-side, so rows
        # written many times are collapsed before any task sees them all.
        log = last_write_wins(log)
    rows = _with_time_bucket(log.select("symbol_coin", "timestamp", *columns), bucket_seconds, splits)
    rows = rows.repartition("symbol_coin", "_b")
    counts = rows.groupBy("symbol_coin", "_b").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy("symbol_coin").orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        "symbol_coin", "_b", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("symbol_coin", "_b").orderBy(F.col("timestamp").desc())
    ranked = rows.withColumn("_r", F.row_number().over(inside))
    return ranked.join(offsets, ["symbol_coin", "_b"]).select(
        "symbol_coin", "timestamp", *columns, (F.col("_offset") + F.col("_r")).cast("int").alias("recency"))


def stale_symbols(log: DataFrame, as_of: Column, threshold_seconds: int = 300) -> DataFrame:
    """Symbols whose newest tick up to ``as_of`` is older than the threshold."""
    newest = (
        log.where(F.col("timestamp") <= as_of)
        .groupBy("symbol_coin").agg(F.max("timestamp").alias("last_tick"))
    )
    age = F.floor((F.unix_micros(as_of) - F.unix_micros("last_tick")) / F.lit(1000000)).cast("bigint")
    return (
        newest.select("symbol_coin", "last_tick", age.alias("age_seconds"))
        .where(F.unix_micros(as_of) - F.unix_micros("last_tick") > F.lit(threshold_seconds * 1000000))
    )


def tick_gaps(log: DataFrame, gap_seconds: int = 30, bucket_seconds: int = 3600,
              splits: list[float] | None = None) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive distinct ticks.

    The previous timestamp comes from ``lag`` inside each ``(symbol, time
    bucket)``; the first tick of a bucket takes the newest tick of the
    symbol's earlier buckets from a small per-bucket table, so no symbol is
    ever ranked whole in one task.
    """
    keys = _with_time_bucket(log.select("symbol_coin", "timestamp"), bucket_seconds, splits)
    # Distinct keys first (map-side partial de-duplication), then clustered.
    keys = keys.dropDuplicates(["symbol_coin", "_b", "timestamp"]).repartition("symbol_coin", "_b")
    inside = Window.partitionBy("symbol_coin", "_b").orderBy("timestamp")
    lagged = keys.withColumn("_prev", F.lag("timestamp").over(inside))
    tops = keys.groupBy("symbol_coin", "_b").agg(F.max("timestamp").alias("_top"))
    earlier = Window.partitionBy("symbol_coin").orderBy("_b")
    carry = tops.select("symbol_coin", "_b", F.lag("_top").over(earlier).alias("_carry"))
    joined = lagged.join(carry, ["symbol_coin", "_b"])
    start = F.coalesce(F.col("_prev"), F.col("_carry"))
    micros = F.unix_micros("timestamp") - F.unix_micros(start)
    secs = F.floor(micros / F.lit(1000000)).cast("bigint")
    gaps = joined.select(
        "symbol_coin", start.alias("gap_start"), F.col("timestamp").alias("gap_end"), secs.alias("gap_seconds"),
        micros.alias("_us"))
    return gaps.where(F.col("gap_start").isNotNull() & (F.col("_us") > F.lit(gap_seconds * 1000000))).drop("_us")
