"""The "now" of an archive, for jobs that answer "as of now".

Jobs never read the wall clock. When a caller gives no ``as_of``, "now" is
the newest genuine tick time of the data the job reads:

- ``store_now``: the newest ``timestamp`` of the stored tick table;
- ``topic_now``: the newest decoded tick ``timestamp`` that is not ahead of
  the broker's newest append time, so a producer with a skewed clock (ticks
  stamped days ahead) cannot move it.

Each value comes from a one-row aggregate and is turned into a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickflow.sources import tables


def at_micros(micros: int | None) -> Column:
    """A timestamp literal from epoch microseconds (time-zone free)."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def store_now(spark: SparkSession, root: str) -> Column:
    row = tables.tick_store(spark, root).agg(F.max(F.unix_micros("timestamp")).alias("t")).first()
    return at_micros(row["t"])


def topic_now(spark: SparkSession, root: str) -> Column:
    from tickflow.sources.topic import decode_records, ticks_of

    records = tables.tick_messages(spark, root)
    broker = records.agg(F.max(F.unix_micros("publish_time")).alias("t")).first()["t"]
    ticks = ticks_of(decode_records(records)).where(F.unix_micros("timestamp") <= F.lit(broker))
    row = ticks.agg(F.max(F.unix_micros("timestamp")).alias("t")).first()
    return at_micros(row["t"])
