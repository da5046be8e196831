"""Jobs computing price statistics from the decoded tick topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import windows as Wn
from tickflow.plans.sqlparts import DECODED_TICKS_CTE, SLIDING_MEANS_CTE
from tickflow.settings import DEFAULT_WINDOWS, WindowSettings
from tickflow.sources.topic import distinct_records


NARROW = ("topic", "partition", "offset", "symbol_coin", "timestamp", "price")


def narrow_ticks(spark: SparkSession, root: str, columns: tuple[str, ...] = NARROW,
                 ticks_path: str | None = None) -> DataFrame:
    """Decoded ticks before de-duplication, narrowed for aggregation.

    The aggregate jobs remove record copies themselves, combined map-side.
    Only the named columns are decoded. With ``ticks_path`` the ticks are
    read from the decoded tick folder written by ``ticks.write_decoded``
    instead of parsing the topic again; Parquet then reads only those columns.
    """
    from tickflow.session import use_utc
    from tickflow.sources import tables
    from tickflow.sources.topic import decode_records, ticks_of

    use_utc(spark)
    if ticks_path is not None:
        return spark.read.parquet(ticks_path).select(*columns)
    return ticks_of(decode_records(tables.tick_messages(spark, root)), columns)


def sliding_means(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS,
                  ticks_path: str | None = None) -> DataFrame:
    """Arithmetic, geometric and harmonic mean of price per symbol over every
    sliding window (300 s every 30 s by default) that holds a tick."""
    return Wn.sliding_means(narrow_ticks(spark, root, ticks_path=ticks_path), settings).select(
        *Wn.WINDOW_MEANS_COLUMNS)


SLIDING_MEANS_SQL = "WITH " + DECODED_TICKS_CTE + "," + SLIDING_MEANS_CTE + r"""
SELECT symbol_coin, arithmetic_mean, geometric_mean, harmonic_mean, start_time, end_time FROM windows
"""


def write_window_means(spark: SparkSession, root: str, path: str,
                       settings: WindowSettings = DEFAULT_WINDOWS) -> None:
    """Write the window-means table keyed by ``(symbol_coin, end_time)``.

    Partitioned by UTC date of ``end_time``; within files rows are sorted by
    symbol, newest window first, the order the read queries want. A busy day
    or symbol is shared among several tasks.
    """
    means = sliding_means(spark, root, settings).withColumn("end_date", F.to_date("end_time"))
    (
        means.repartitionByRange("end_date", "symbol_coin", "end_time")
        .sortWithinPartitions("end_date", "symbol_coin", F.col("end_time").desc())
        .write.mode("overwrite").partitionBy("end_date").parquet(path)
    )


def window_tick_counts(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS,
                       ticks_path: str | None = None) -> DataFrame:
    """Ticks and priced ticks of each symbol's sliding windows, to find thin ones."""
    return Wn.window_tick_counts(narrow_ticks(spark, root, ticks_path=ticks_path), settings)


WINDOW_TICK_COUNTS_SQL = "WITH " + DECODED_TICKS_CTE + "," + SLIDING_MEANS_CTE + r"""
SELECT symbol_coin, start_time, end_time, n_ticks AS ticks, n_priced AS priced FROM windows
"""


def tumbling_means(spark: SparkSession, root: str, seconds: int = 60, ticks_path: str | None = None) -> DataFrame:
    """The three means per symbol over non-overlapping windows of ``seconds``."""
    return Wn.tumbling_means(narrow_ticks(spark, root, ticks_path=ticks_path), seconds).select(
        *Wn.WINDOW_MEANS_COLUMNS)


TUMBLING_MEANS_SQL = "WITH " + DECODED_TICKS_CTE + r"""
, assigned AS (SELECT symbol_coin, price, floor(epoch("timestamp") / 60)::BIGINT * 60 AS start_s FROM ticks)
SELECT symbol_coin,
       avg(price) AS arithmetic_mean,
       CASE WHEN count(price) = 0 THEN NULL WHEN min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
            ELSE exp(avg(ln(CASE WHEN price > 0 THEN price END))) END AS geometric_mean,
       CASE WHEN count(price) = 0 THEN NULL WHEN min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
            ELSE count(price) / sum(1 / CASE WHEN price > 0 THEN price END) END AS harmonic_mean,
       make_timestamp(start_s * 1000000) AS start_time,
       make_timestamp((start_s + 60) * 1000000) AS end_time
FROM assigned GROUP BY symbol_coin, start_s
"""


def symbol_means(spark: SparkSession, root: str, ticks_path: str | None = None) -> DataFrame:
    """Tick count and the three means of each symbol over its whole history."""
    return Wn.symbol_means(narrow_ticks(spark, root, ticks_path=ticks_path))


SYMBOL_MEANS_SQL = "WITH " + DECODED_TICKS_CTE + r"""
SELECT symbol_coin, count(*) AS ticks,
       avg(price) AS arithmetic_mean,
       CASE WHEN count(price) = 0 THEN NULL WHEN min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
            ELSE exp(avg(ln(CASE WHEN price > 0 THEN price END))) END AS geometric_mean,
       CASE WHEN count(price) = 0 THEN NULL WHEN min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
            ELSE count(price) / sum(1 / CASE WHEN price > 0 THEN price END) END AS harmonic_mean
FROM ticks GROUP BY symbol_coin
"""


def newest_windows(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS,
                   means_path: str | None = None) -> DataFrame:
    """Each symbol's window with the greatest end time, as the all-symbol
    aggregate route serves it (it holds at most the last slide of ticks).
    Read from a stored window-means table when ``means_path`` is given."""
    if means_path is not None:
        from tickflow.operators.latest import newest_windows as newest

        return newest(window_means(spark, root, settings, means_path))
    return Wn.newest_window_per_symbol(narrow_ticks(spark, root), settings)


NEWEST_WINDOWS_SQL = "WITH " + DECODED_TICKS_CTE + "," + SLIDING_MEANS_CTE + r"""
SELECT symbol_coin, arithmetic_mean, geometric_mean, harmonic_mean, start_time, end_time
FROM windows QUALIFY row_number() OVER (PARTITION BY symbol_coin ORDER BY end_time DESC) = 1
"""


def minute_bars(spark: SparkSession, root: str, ticks_path: str | None = None) -> DataFrame:
    """Open, high, low and close price per symbol and UTC minute.

    Ticks are ordered by timestamp, then publish time, partition and offset.
    Copies are removed by address and the bars are aggregated with map-side
    combining, so a crowded minute is never gathered raw.
    """
    t = narrow_ticks(spark, root, (*NARROW, "publish_time"), ticks_path).where(F.col("price").isNotNull())
    s = F.unix_seconds("timestamp")
    t = distinct_records(t.withColumn("_minute", s - F.pmod(s, F.lit(60))))
    order = F.struct("timestamp", "publish_time", "partition", "offset")
    bars = t.groupBy("symbol_coin", "_minute").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars.select(
        "symbol_coin", F.timestamp_seconds("_minute").alias("minute_start"),
        "open", "high", "low", "close", "ticks",
    )


MINUTE_BARS_SQL = "WITH " + DECODED_TICKS_CTE + r"""
, m AS (SELECT *, floor(epoch("timestamp") / 60)::BIGINT * 60 AS ms FROM ticks WHERE price IS NOT NULL)
SELECT symbol_coin, make_timestamp(ms * 1000000) AS minute_start,
       arg_min(price, ("timestamp", publish_time, "partition", "offset")) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, ("timestamp", publish_time, "partition", "offset")) AS close,
       count(*) AS ticks
FROM m GROUP BY symbol_coin, ms
"""


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000,
                           ticks_path: str | None = None) -> DataFrame:
    """Approximate median and 99th percentile of price per symbol and UTC hour.

    ``percentile_approx`` keeps a mergeable sketch per group, so a crowded
    hour is combined map-side; with ``accuracy`` 10000 the rank error is at
    most n / 10000, and every answer is one of the group's prices.
    """
    t = narrow_ticks(spark, root, ticks_path=ticks_path).where(F.col("price").isNotNull())
    s = F.unix_seconds("timestamp")
    t = distinct_records(t.withColumn("_hour", s - F.pmod(s, F.lit(3600))))
    q = t.groupBy("symbol_coin", "_hour").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("price", [0.5, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "symbol_coin", F.timestamp_seconds("_hour").alias("hour_start"), "ticks",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
    )


def window_means(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS,
                 means_path: str | None = None, until: Column | None = None) -> DataFrame:
    """The window-means table: read from ``means_path`` when a stored copy is
    given (see ``write_window_means``), else computed from the topic. Of a
    stored copy, only dates up to that of ``until`` are read."""
    if means_path is not None:
        stored = spark.read.parquet(means_path)
        if until is not None:
            stored = stored.where(F.col("end_date") <= F.to_date(until))
        return stored.select(*Wn.WINDOW_MEANS_COLUMNS)
    return sliding_means(spark, root, settings)


def stored_window(spark: SparkSession, means_path: str, end: Column) -> DataFrame:
    """Rows of a stored window-means table (see ``write_window_means``) ending
    at ``end``; the date filter prunes the scan to one partition."""
    table = spark.read.parquet(means_path)
    return table.where((F.col("end_date") == F.to_date(end)) & (F.col("end_time") == end)).select(
        *Wn.WINDOW_MEANS_COLUMNS)


def last_closed_window(spark: SparkSession, root: str, as_of=None, symbol: str | None = None,
                       settings: WindowSettings = DEFAULT_WINDOWS, means_path: str | None = None,
                       ticks_path: str | None = None) -> DataFrame:
    """Per symbol, the window ending exactly at ``as_of`` floored to the slide.

    Windows use all ticks, including ones that arrived after ``as_of``. With
    no ``as_of`` the archive's newest genuine tick time is used. With
    ``means_path`` the window is read from a stored window-means table
    instead of being computed from the topic.
    """
    from tickflow.plans.clock import topic_now

    if as_of is None:
        as_of = topic_now(spark, root)
    from tickflow.functions.timecols import floor_to

    if not isinstance(as_of, Column):
        as_of = F.lit(as_of).cast("timestamp")
    if means_path is not None:
        stored = stored_window(spark, means_path, floor_to(as_of, settings.slide))
        return stored if symbol is None else stored.where(F.col("symbol_coin") == F.lit(symbol))
    t = narrow_ticks(spark, root, ticks_path=ticks_path)
    if symbol is not None:
        t = t.where(F.col("symbol_coin") == F.lit(symbol))
    return Wn.window_ending(t, floor_to(as_of, settings.slide), settings).select(*Wn.WINDOW_MEANS_COLUMNS)


LAST_CLOSED_WINDOW_SQL = "WITH " + DECODED_TICKS_CTE + "," + SLIDING_MEANS_CTE + r"""

, clock AS (
  SELECT floor(epoch(max("timestamp")) / 30)::BIGINT * 30 AS e FROM ticks
  WHERE "timestamp" <= (SELECT max(publish_time) FROM tick_messages)
)
SELECT symbol_coin, arithmetic_mean, geometric_mean, harmonic_mean, start_time, end_time
FROM windows, clock WHERE epoch(end_time)::BIGINT = clock.e
"""


def _single_mean(spark: SparkSession, root: str, name: str, settings: WindowSettings) -> DataFrame:
    return sliding_means(spark, root, settings).select("symbol_coin", "start_time", "end_time", name)


def arithmetic_mean(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """The arithmetic mean alone, per symbol and sliding window."""
    return _single_mean(spark, root, "arithmetic_mean", settings)


def geometric_mean(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """The geometric mean alone (log space), per symbol and sliding window."""
    return _single_mean(spark, root, "geometric_mean", settings)


def harmonic_mean(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """The harmonic mean alone, per symbol and sliding window."""
    return _single_mean(spark, root, "harmonic_mean", settings)


def window_assignment(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """Every distinct tick record with each sliding window it lies in (ten per
    tick with the default settings): half-open, epoch-aligned windows."""
    from tickflow.sources.topic import distinct_records

    ticks = distinct_records(narrow_ticks(spark, root))
    assigned = ticks.select(
        "topic", "partition", "offset", "symbol_coin", "timestamp",
        F.window("timestamp", settings.spark_duration(), settings.spark_slide()).alias("w"))
    return assigned.select("topic", "partition", "offset", "symbol_coin", "timestamp",
                           F.col("w.start").alias("start_time"), F.col("w.end").alias("end_time"))


def _one_mean_sql(name: str) -> str:
    return "WITH " + DECODED_TICKS_CTE + "," + SLIDING_MEANS_CTE + f"""
SELECT symbol_coin, start_time, end_time, {name} FROM windows
"""


ARITHMETIC_MEAN_SQL = _one_mean_sql("arithmetic_mean")
GEOMETRIC_MEAN_SQL = _one_mean_sql("geometric_mean")
HARMONIC_MEAN_SQL = _one_mean_sql("harmonic_mean")

WINDOW_ASSIGNMENT_SQL = "WITH " + DECODED_TICKS_CTE + r"""
SELECT topic, "partition", "offset", symbol_coin, "timestamp",
       make_timestamp((floor(epoch("timestamp") / 30)::BIGINT - k) * 30 * 1000000) AS start_time,
       make_timestamp(((floor(epoch("timestamp") / 30)::BIGINT - k) * 30 + 300) * 1000000) AS end_time
FROM ticks, range(10) AS r(k)
"""
