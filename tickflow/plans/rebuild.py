"""Rebuilds the stored tables from the archived API responses alone.

Needed when the topic and the tables are lost, or were written by faulty code. The
job takes the way the service takes: responses become ticks, ticks become wire
messages, and both tables are built from what the messages decode to.

Each step writes to a folder of its own and then leaves a commit record. A run that
was stopped, at whatever point, is started again on the same folder: committed steps
are read and not repeated, and what an unfinished step has written is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import means as M
from tickflow.operators import latest as L
from tickflow.operators import windows as Wn
from tickflow.plans.means import NARROW
from tickflow.plans.snapshots import SNAPSHOT_INGEST_SQL
from tickflow.plans.sqlparts import SLIDING_MEANS_CTE
from tickflow.session import scratch_path, use_utc
from tickflow.settings import DEFAULT_WINDOWS, TICK_FIELDS, WindowSettings
from tickflow.sources import snapshots as S
from tickflow.sources import tables
from tickflow.sources.topic import decode_records, ticks_of
from tickflow.streaming.tables import list_folder, make_folder


def _once(spark: SparkSession, folder: str, step: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of a step, which is worked out unless a commit record names it.

    The record is an empty folder ``<step>=<attempt>``: it is there or not, never half.
    """
    def committed() -> list[str]:
        return sorted(name for name in list_folder(spark, f"{folder}/commits") if name.startswith(f"{step}="))

    if not committed():
        attempt = uuid.uuid4().hex[:12]
        rows().write.parquet(f"{folder}/{step}-{attempt}")
        make_folder(spark, f"{folder}/commits/{step}={attempt}")
    return spark.read.parquet(f"{folder}/{committed()[0].replace('=', '-')}")


def rebuild_tables(polls: DataFrame, folder: str, settings: WindowSettings = DEFAULT_WINDOWS) -> tuple[DataFrame, DataFrame]:
    """The tick table and the window-means table built from ``polls``, stored below ``folder``.

    Of ticks with the same symbol and second the one from the latest poll stays in the
    tick table, whenever polls were archived; the means count all of them. Polls and
    assets that can't be used are listed in the step ``rejects``.
    """
    spark = use_utc(polls.sparkSession)

    def read() -> DataFrame:
        return S.parse_polls(S.distinct_polls(polls).select("poll_id", "fetched_at", "payload"))

    def publish() -> DataFrame:
        ticks = S.coin_ticks(S.explode_coins(read()), keep=("fetched_at",))
        address = {"topic": F.col("poll_id").cast("string"), "partition": F.lit(0), "offset": F.col("position").cast("bigint")}
        return S.wire_messages(ticks, keep=("poll_id", "position", "fetched_at")).withColumns(address).withColumnRenamed("fetched_at", "publish_time")

    def quarantine() -> DataFrame:
        parsed = read()
        return S.poll_rejects(parsed).unionByName(S.coin_rejects(S.explode_coins(parsed)))

    _once(spark, folder, "rejects", quarantine)
    messages = _once(spark, folder, "messages", publish)
    decoded = decode_records(messages)
    newest = [F.col(c).desc() for c in ("publish_time", "poll_id", "position")]
    ticks = _once(spark, folder, "ticks", lambda: L.top1(ticks_of(decoded), list(L.STORE_KEY), newest).select(*TICK_FIELDS))
    means = _once(spark, folder, "means", lambda: Wn.sliding_means(ticks_of(decoded, NARROW), settings).select(*Wn.WINDOW_MEANS_COLUMNS))
    return ticks, means


def archive_rebuild(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rows of both stored tables, rebuilt from the archived API responses.

    ``stored_table`` names the table; ``time`` is a tick's timestamp or a window's end.
    Give the ``folder`` of a run that was stopped to go on with it.
    """
    ticks, means = rebuild_tables(tables.market_polls(spark, root), folder or scratch_path(spark, "rebuild"))
    nothing = F.lit(None).cast("double")
    return ticks.select(
        F.lit("ticks").alias("stored_table"), "symbol_coin", F.col("timestamp").alias("time"), "price", *[nothing.alias(c) for c in M.MEAN_COLUMNS],
    ).unionByName(means.select(F.lit("means").alias("stored_table"), "symbol_coin", F.col("end_time").alias("time"), nothing.alias("price"), *M.MEAN_COLUMNS))


ARCHIVE_REBUILD_SQL = "WITH ingested AS (" + SNAPSHOT_INGEST_SQL + r"""),
ticks AS (
  SELECT i.*, p.fetched_at FROM ingested i JOIN (SELECT DISTINCT poll_id, fetched_at FROM market_polls) p ON i.poll_id = p.poll_id
  WHERE symbol_coin IS NOT NULL
),
""" + SLIDING_MEANS_CTE + r""",
current_ticks AS (
  SELECT * FROM ticks
  QUALIFY row_number() OVER (PARTITION BY symbol_coin, "timestamp" ORDER BY fetched_at DESC, poll_id DESC, position DESC) = 1
)
SELECT 'ticks' AS stored_table, symbol_coin, "timestamp" AS time, price,
       NULL::DOUBLE AS arithmetic_mean, NULL::DOUBLE AS geometric_mean, NULL::DOUBLE AS harmonic_mean
FROM current_ticks
UNION ALL
SELECT 'means', symbol_coin, end_time, NULL, arithmetic_mean, geometric_mean, harmonic_mean FROM windows
"""
