"""What readers saw while the stream was still running, next to what all ticks give.

The live means table holds, at any moment, only the ticks that had arrived by then, and
none that came after the watermark had closed their window. Each window's state is
kept in the order of arrival, so the state at the moment of a request is read off
without going through the window's ticks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions import means as M
from tickflow.functions.timecols import floor_to
from tickflow.operators.asof import asof_join
from tickflow.plans.dashboard import DASHBOARD_AGGREGATE_ANSWERS_SQL, dashboard_aggregate_answers
from tickflow.plans.means import window_tick_counts
from tickflow.plans.ticks import LATE_TICK_AUDIT_SQL, watermarked_ticks
from tickflow.session import cut_lineage
from tickflow.settings import DEFAULT_WINDOWS, WindowSettings
from tickflow.sources import tables

WINDOW = ["symbol_coin", "end_time"]


def applied_ticks(ticks: DataFrame, settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """One row for each tick and each of its windows that was still open when it arrived.

    ``ticks`` has a symbol, a time, a price, the ``publish_time`` and the ``watermark`` then.
    """
    first = F.unix_seconds("timestamp") - F.pmod(F.unix_seconds("timestamp"), F.lit(settings.slide)) + F.lit(settings.slide)
    ends = F.sequence(first, first + F.lit((settings.panes - 1) * settings.slide), F.lit(settings.slide))
    spread = ticks.select("symbol_coin", "price", "publish_time", "watermark", F.explode(ends).alias("_end"))
    spread = spread.withColumn("end_time", F.timestamp_seconds("_end"))
    return spread.where(F.col("watermark").isNull() | (F.col("end_time") > F.col("watermark"))).select(*WINDOW, "publish_time", "price")


def windows_seen(requests: DataFrame, applied: DataFrame, buckets: int | None = None) -> DataFrame:
    """The newest window that each request could see: ended and with a tick by ``received_at``.

    Adds ``end_time`` to ``requests``, which have a ``symbol_coin``; NULL if there was none.
    """
    there = applied.groupBy(*WINDOW).agg(F.min("publish_time").alias("_first"))
    there = there.withColumn("_since", F.greatest("end_time", "_first"))
    by_then = Window.partitionBy("symbol_coin").orderBy("_since", "end_time").rowsBetween(Window.unboundedPreceding, 0)
    newest = there.select("symbol_coin", "_since", F.max("end_time").over(by_then).alias("end_time"))
    return asof_join(requests, newest, ["symbol_coin"], "received_at", "_since", ["end_time"], order_cols=("end_time",), buckets=buckets)


def states_at(requests: DataFrame, applied: DataFrame) -> DataFrame:
    """Tick count and means of each request's window as of ``received_at``, as ``stream_`` columns.

    Ticks and requests of a window are put in the order of time; sums run along it.
    """
    request = F.struct(*requests.columns)
    kind = requests.select(request.alias("_request")).schema["_request"].dataType
    ticks = applied.select(*WINDOW, F.col("publish_time").alias("_at"), F.lit(0).alias("_asks"), *M.value_columns(F.col("price")), F.lit(None).cast(kind).alias("_request"))
    asked = requests.select(*WINDOW, F.col("received_at").alias("_at"), F.lit(1).alias("_asks"), *M.value_columns(F.lit(None).cast("double")), request.alias("_request"))
    by_then = Window.partitionBy(*WINDOW).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    running = ticks.unionByName(asked).select("_asks", "_request", F.sum(1 - F.col("_asks")).over(by_then).alias("stream_ticks"), *M.running_columns(by_then))
    means = [c.alias(f"stream_{name}") for name, c in zip(M.MEAN_COLUMNS, M.finish_columns())]
    return running.where("_asks = 1").select("_request.*", "stream_ticks", *means)


def means_at_requests(spark: SparkSession, root: str, settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """For every answer to a latest-aggregate request, the window over all ticks and the one the stream showed then.

    ``agree`` tells whether both are the same window with the same number of ticks.
    """
    log = tables.dashboard_requests(spark, root).select("request_id", "received_at", "symbol_param").dropDuplicates(["request_id"])
    counts = window_tick_counts(spark, root, settings).select(*WINDOW, F.col("ticks").alias("batch_ticks"))
    answers = dashboard_aggregate_answers(spark, root, settings).join(counts, WINDOW, "left").select(
        "request_id", "symbol_coin", F.col("end_time").alias("batch_end_time"), F.coalesce("batch_ticks", F.lit(0)).alias("batch_ticks"),
        *[F.col(c).alias(f"batch_{c}") for c in M.MEAN_COLUMNS])
    answers = cut_lineage(answers.join(log, "request_id"))
    applied = cut_lineage(applied_ticks(watermarked_ticks(spark, root, ("price",)), settings))

    named = answers.where(F.col("symbol_param").isNotNull()).withColumn("end_time", floor_to(F.col("received_at"), settings.slide))
    newest = windows_seen(answers.where(F.col("symbol_param").isNull()), applied, int(spark.conf.get("spark.sql.shuffle.partitions")))
    seen = states_at(named.unionByName(newest), applied)
    end = F.when(F.col("stream_ticks") > 0, F.col("end_time"))  # a window without ticks isn't there
    agree = F.col("batch_end_time").eqNullSafe(F.col("stream_end_time")) & (F.col("batch_ticks") == F.col("stream_ticks"))
    columns = [f"{side}_{c}" for side in ("batch", "stream") for c in ("end_time", "ticks", *M.MEAN_COLUMNS)]
    return seen.withColumn("stream_end_time", end).select("request_id", "symbol_coin", agree.alias("agree"), *columns)


# Every window's ticks are gone through again for every request.
MEANS_AT_REQUESTS_SQL = LATE_TICK_AUDIT_SQL.partition("scored AS (")[0] + r"""
applied AS (
  SELECT symbol_coin, price, publish_time, make_timestamp(e * 1000000) AS end_time
  FROM (SELECT *, (floor(epoch("timestamp") / 30)::BIGINT + 1 + k) * 30 AS e FROM marked, range(10) r(k))
  WHERE high IS NULL OR e > epoch(high) - 300
),
answers AS (""" + DASHBOARD_AGGREGATE_ANSWERS_SQL + r"""),
log AS (SELECT DISTINCT request_id, received_at, symbol_param FROM dashboard_requests),
counts AS (
  SELECT symbol_coin, make_timestamp((floor(epoch("timestamp") / 30)::BIGINT + 1 + k) * 30000000) AS end_time, count(*) AS n
  FROM ticks, range(10) r(k) GROUP BY ALL
),
asked AS (SELECT a.*, l.received_at, l.symbol_param FROM answers a JOIN log l ON a.request_id = l.request_id),
states AS (
  SELECT a.request_id, a.symbol_coin, t.end_time, count(*) AS n, avg(price) AS am,
         CASE WHEN count(price) = 0 OR min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
              ELSE exp(avg(ln(CASE WHEN price > 0 THEN price END))) END AS gm,
         CASE WHEN count(price) = 0 OR min(price) < 0 THEN NULL WHEN min(price) = 0 THEN 0
              ELSE count(price) / sum(1 / CASE WHEN price > 0 THEN price END) END AS hm
  FROM asked a JOIN applied t ON t.symbol_coin = a.symbol_coin AND t.publish_time <= a.received_at
   AND t.end_time <= a.received_at AND (a.symbol_param IS NULL OR t.end_time > a.received_at - INTERVAL 30 SECOND)
  GROUP BY a.request_id, a.symbol_coin, t.end_time
  QUALIFY row_number() OVER (PARTITION BY a.request_id, a.symbol_coin ORDER BY t.end_time DESC) = 1
)
SELECT a.request_id, a.symbol_coin, a.end_time IS NOT DISTINCT FROM s.end_time AND coalesce(c.n, 0) = coalesce(s.n, 0) AS agree,
       a.end_time AS batch_end_time, coalesce(c.n, 0) AS batch_ticks, a.arithmetic_mean AS batch_arithmetic_mean,
       a.geometric_mean AS batch_geometric_mean, a.harmonic_mean AS batch_harmonic_mean,
       s.end_time AS stream_end_time, coalesce(s.n, 0) AS stream_ticks, s.am AS stream_arithmetic_mean,
       s.gm AS stream_geometric_mean, s.hm AS stream_harmonic_mean
FROM asked a LEFT JOIN states s ON a.request_id = s.request_id AND a.symbol_coin = s.symbol_coin
LEFT JOIN counts c ON c.symbol_coin = a.symbol_coin AND c.end_time = a.end_time
"""
