"""Incremental window means: merge newly landed records into the means table.

Each run is given the records landed since the last run (with a run number).
It recomputes only the windows that contain a new tick, from all ticks so far,
and replaces those rows of the means table. Late ticks are never dropped.

State lives in one folder:

- ``records/run=<n>``: addresses of the records run ``n`` processed, and
  ``marks/run=<n>`` the greatest offset per topic partition; a record seen by
  an earlier run is skipped, so a rerun of the same records changes nothing
  (records above the marks skip the address check);
- ``ticks/run=<n>/hour=<h>``: the distinct decoded ticks of run ``n``
  (address, symbol, time, price) by hour, the history later runs recompute
  from; a run reads only the hours its touched windows cover;
- ``means/end_date=<d>``: the window-means table, keyed by
  ``(symbol_coin, end_time)``, partitioned by UTC date of ``end_time``;
- ``staging/run=<n>``: the new content of the date partitions a run touches.

Every write replaces exactly the folders of its own run or the partitions it
rewrites, so a retried run is harmless. Only partitions holding a touched
window are rewritten, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import means as M
from tickflow.operators import windows as Wn
from tickflow.settings import DEFAULT_WINDOWS, WindowSettings
from tickflow.sources.topic import ADDRESS, decode_records, distinct_records, ticks_of
from tickflow.streaming.tables import path_has_files

TICK_COLUMNS = (*ADDRESS, "symbol_coin", "timestamp", "price")


class MeansBackfill:
    def __init__(self, spark: SparkSession, state: str, settings: WindowSettings = DEFAULT_WINDOWS):
        self.spark = spark
        self.state = state.rstrip("/")
        self.settings = settings

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.state}/{name}"
        if not path_has_files(self.spark, path):
            return None
        return self.spark.read.option("basePath", path).parquet(path)

    def _write_run(self, df: DataFrame, name: str, run: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.state}/{name}/run={run}")

    def _unseen(self, records: DataFrame, run: int) -> DataFrame:
        """Records no earlier run processed.

        Offsets of a topic partition only grow, so a record above its
        partition's high-water mark is new; only records at or below it
        (archive copies, rare late deliveries) are checked against the
        processed addresses, and only when there are any.
        """
        from tickflow.operators.sizing import is_small

        marks = self._read("marks")
        if marks is None:
            return records
        marks = marks.where(F.col("run") != F.lit(run)).groupBy("topic", "partition").agg(
            F.max("mark").alias("_mark"))
        marks = F.broadcast(marks) if is_small(marks) else marks
        tagged = records.join(marks, ["topic", "partition"], "left")
        above = tagged.where(F.col("_mark").isNull() | (F.col("offset") > F.col("_mark"))).drop("_mark")
        below = tagged.where(F.col("offset") <= F.col("_mark")).drop("_mark")
        if below.limit(1).count() == 0:
            return above
        seen = self._read("records").where(F.col("run") != F.lit(run)).select(*ADDRESS)
        return above.unionByName(below.join(seen, list(ADDRESS), "left_anti"))

    def run(self, records: DataFrame, run: int) -> int:
        """Merge one run of landed records. Returns the number of windows
        recomputed (0 when every record was already processed)."""
        new = self._unseen(records.dropDuplicates(list(ADDRESS)), run).persist()
        ticks = distinct_records(ticks_of(decode_records(new)).select(*TICK_COLUMNS))
        hour = F.unix_seconds("timestamp") - F.pmod(F.unix_seconds("timestamp"), F.lit(3600))
        # History is partitioned by run, then by hour of the tick, so a later
        # run reads only the hours its touched windows cover.
        ticks.withColumn("hour", hour).write.mode("overwrite").partitionBy("hour").parquet(
            f"{self.state}/ticks/run={run}")
        self._write_run(new.select(*ADDRESS).sortWithinPartitions(*ADDRESS), "records", run)
        self._write_run(new.groupBy("topic", "partition").agg(F.max("offset").alias("mark")), "marks", run)
        new.unpersist()

        # Read back with the known schema: a run without new ticks writes no file.
        fresh = self.spark.read.schema(ticks.schema.add("hour", "long")).parquet(f"{self.state}/ticks/run={run}")
        slide, back = self.settings.slide, (self.settings.panes - 1) * self.settings.slide
        s = F.unix_seconds("timestamp")
        pane = s - F.pmod(s, F.lit(slide))
        touched = fresh.select(
            "symbol_coin", F.explode(F.sequence(pane - F.lit(back), pane, F.lit(slide))).alias("_start")
        ).distinct().persist()
        n = touched.count()
        if n == 0:
            touched.unpersist()
            return 0

        # Ticks of the touched symbols whose pane lies in some touched window.
        needed = touched.select("symbol_coin", F.explode(
            F.sequence(F.col("_start"), F.col("_start") + F.lit(back), F.lit(slide))).alias("_pane")).distinct()
        hours = [r[0] for r in needed.select((F.col("_pane") - F.pmod(F.col("_pane"), F.lit(3600))).alias("h"))
                 .distinct().collect()]
        history = self._read("ticks").where(F.col("hour").isin(hours)).select(*TICK_COLUMNS)
        hist_pane = F.unix_seconds("timestamp") - F.pmod(F.unix_seconds("timestamp"), F.lit(slide))
        relevant = history.withColumn("_pane", hist_pane).join(needed, ["symbol_coin", "_pane"], "left_semi") \
            .drop("_pane")
        merged = Wn.sliding_partials(relevant, self.settings, deduplicate=False) \
            .join(touched, ["symbol_coin", "_start"], "left_semi")
        recomputed = merged.select(
            "symbol_coin", *M.finish_columns(),
            F.timestamp_seconds("_start").alias("start_time"),
            F.timestamp_seconds(F.col("_start") + F.lit(self.settings.duration)).alias("end_time"),
        ).withColumn("end_date", F.to_date("end_time"))

        dates = recomputed.select("end_date").distinct()
        old = self._read("means")
        if old is not None:
            kept = old.join(dates, "end_date", "left_semi").join(
                recomputed.select("symbol_coin", "end_time"), ["symbol_coin", "end_time"], "left_anti")
            content = kept.select(*recomputed.columns).unionByName(recomputed)
        else:
            content = recomputed
        staging = f"{self.state}/staging/run={run}"
        content.write.mode("overwrite").parquet(staging)
        (
            self.spark.read.parquet(staging)
            .repartitionByRange("end_date", "symbol_coin", "end_time")
            .sortWithinPartitions("end_date", "symbol_coin", F.col("end_time").desc())
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("end_date").parquet(f"{self.state}/means")
        )
        touched.unpersist()
        return n

    def table(self) -> DataFrame:
        """The current window-means table."""
        means = self._read("means")
        return means.select(*Wn.WINDOW_MEANS_COLUMNS)


def backfill_in_arrival_order(spark: SparkSession, records: DataFrame, state: str, cutoffs: list[int],
                              settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """Feed ``records`` to a backfill in runs cut at the given publish times
    (epoch microseconds), in arrival order; returns the means table."""
    job = MeansBackfill(spark, state, settings)
    bounds = [None, *cutoffs, None]
    for run, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = records
        if lo is not None:
            part = part.where(F.unix_micros("publish_time") > F.lit(lo))
        if hi is not None:
            part = part.where(F.unix_micros("publish_time") <= F.lit(hi))
        job.run(part, run)
    return job.table()
