"""Jobs over the stored tick table (the write log of the upsert sink)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import latest as L
from tickflow.plans.clock import store_now
from tickflow.plans.sqlparts import RESOLVED_STORE_CTE
from tickflow.session import use_utc
from tickflow.sources import tables

STORE_COLUMNS = (
    "seq", "batch_id", "symbol_coin", "timestamp", "name_coin", "id", "uuid",
    "number_of_markets", "volume", "market_cap", "total_supply", "price", "percent_change_24hr",
)


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.tick_store(spark, root)


def resolved_store(spark: SparkSession, root: str, table: str = "tick_store") -> DataFrame:
    """One current row per ``(symbol_coin, timestamp)``, last write winning."""
    use_utc(spark)
    return L.last_write_wins(tables.read_table(spark, root, table)).select(*STORE_COLUMNS)


def tick_store_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the tick write log into one current row per symbol and second.

    The winner of a key is its row with the greatest ``batch_id``, then
    ``seq``; NULL and zero prices are kept as they are.
    """
    return resolved_store(spark, root)


TICK_STORE_COMPACTION_SQL = "WITH " + RESOLVED_STORE_CTE + " SELECT * FROM resolved"


def write_compacted_store(spark: SparkSession, root: str, path: str, table: str = "tick_store") -> None:
    """Write the compacted table to ``path``, partitioned by UTC date.

    Files are sorted by symbol with the newest tick first; a busy day or symbol
    is shared among several tasks. The write log is
    only read, never changed; the output is overwritten whole, so a rerun is
    harmless. A look-up of one symbol skips the files without it: by the bounds of
    their symbols, or else by their dictionary or bloom filter.
    """
    out = resolved_store(spark, root, table).withColumn("date", F.to_date("timestamp"))
    (
        out.repartitionByRange("date", "symbol_coin", "timestamp")
        .sortWithinPartitions("date", "symbol_coin", F.col("timestamp").desc())
        .write.mode("overwrite").partitionBy("date")
        .option("parquet.bloom.filter.enabled#symbol_coin", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true").parquet(path)
    )


def latest_tick_from_compacted(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """The newest tick of one symbol, served from a compacted table; no row if it is unknown.

    Only the newest date that holds the symbol is read in full: the dates are
    narrowed down first, on two columns.
    """
    use_utc(spark)
    rows = spark.read.parquet(path).where(F.col("symbol_coin") == F.lit(symbol))
    newest = rows.agg(F.max("date")).first()[0]
    found = rows.where(F.col("date") == F.lit(newest))
    return found.orderBy(F.col("timestamp").desc()).limit(1).select(*STORE_COLUMNS)


def latest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The whole newest stored tick of every symbol, however old."""
    return L.latest_ticks(_log(spark, root)).select(*STORE_COLUMNS)


LATEST_TICKS_SQL = "WITH " + RESOLVED_STORE_CTE + r"""
SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY symbol_coin ORDER BY "timestamp" DESC) = 1
"""


def busiest_symbol(spark: SparkSession, root: str) -> str:
    """The symbol with the most stored rows (ties to the smaller symbol)."""
    row = (
        _log(spark, root).groupBy("symbol_coin").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("symbol_coin")).first()
    )
    return row["symbol_coin"]


def latest_tick_for_symbol(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """The newest stored tick of one symbol, or no row if it is unknown.

    The symbol is compared verbatim (case, asterisks and blanks count) and is
    never a pattern. Without ``symbol`` the busiest symbol is used.
    """
    if symbol is None:
        symbol = busiest_symbol(spark, root)
    return L.latest_tick_for_symbol(_log(spark, root), symbol).select(*STORE_COLUMNS)


LATEST_TICK_FOR_SYMBOL_SQL = "WITH " + RESOLVED_STORE_CTE + r"""
, busiest AS (SELECT symbol_coin FROM tick_store GROUP BY symbol_coin ORDER BY count(*) DESC, symbol_coin LIMIT 1)
SELECT r.* FROM resolved r JOIN busiest b ON r.symbol_coin = b.symbol_coin
ORDER BY r."timestamp" DESC LIMIT 1
"""


def _splits(spark: SparkSession, root: str) -> list[float]:
    """Time buckets of about equal row count, one per shuffle partition."""
    from tickflow.operators.asof import time_splits

    return time_splits(_log(spark, root), "timestamp", int(spark.conf.get("spark.sql.shuffle.partitions")))


def symbol_history(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's stored ticks, newest first, with their rank ``recency``."""
    return L.symbol_history(_log(spark, root), splits=_splits(spark, root))


SYMBOL_HISTORY_SQL = "WITH " + RESOLVED_STORE_CTE + r"""
SELECT symbol_coin, "timestamp", price,
       CAST(row_number() OVER (PARTITION BY symbol_coin ORDER BY "timestamp" DESC) AS INTEGER) AS recency
FROM resolved
"""


def write_symbol_history(spark: SparkSession, root: str, path: str) -> None:
    """Write the history clustered by symbol, newest first within each symbol."""
    hist = symbol_history(spark, root)
    (
        hist.repartitionByRange("symbol_coin", "recency")
        .sortWithinPartitions("symbol_coin", "recency")
        .write.mode("overwrite").parquet(path)
    )


def stale_symbols(spark: SparkSession, root: str, as_of: Column | None = None,
                  threshold_seconds: int = 300) -> DataFrame:
    """Symbols whose newest stored tick up to ``as_of`` is older than the
    threshold, though the dashboard still serves them."""
    if as_of is None:
        as_of = store_now(spark, root)
    # The newest timestamp of a symbol does not depend on which write of a
    # key wins, so the log is aggregated directly (map-side combined).
    return L.stale_symbols(_log(spark, root), as_of, threshold_seconds)


STALE_SYMBOLS_SQL = r"""
WITH clock AS (SELECT max("timestamp") AS now FROM tick_store),
newest AS (
  SELECT symbol_coin, max("timestamp") AS last_tick FROM tick_store, clock
  WHERE "timestamp" <= clock.now GROUP BY symbol_coin
)
SELECT symbol_coin, last_tick,
       CAST(floor((epoch_us(clock.now) - epoch_us(last_tick)) / 1000000) AS BIGINT) AS age_seconds
FROM newest, clock WHERE epoch_us(clock.now) - epoch_us(last_tick) > 300 * 1000000
"""


def tick_gaps(spark: SparkSession, root: str, gap_seconds: int = 30) -> DataFrame:
    """Silences longer than ``gap_seconds`` in each symbol's stored ticks."""
    return L.tick_gaps(_log(spark, root), gap_seconds, splits=_splits(spark, root))


TICK_GAPS_SQL = r"""
WITH k AS (SELECT DISTINCT symbol_coin, "timestamp" FROM tick_store),
l AS (SELECT symbol_coin, lag("timestamp") OVER (PARTITION BY symbol_coin ORDER BY "timestamp") AS gap_start,
             "timestamp" AS gap_end FROM k)
SELECT symbol_coin, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 30
"""
