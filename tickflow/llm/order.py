"""Running totals over a whole table in sort order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import cut_lineage


def add_start(rows: DataFrame, size: str, into: str, *by: str) -> DataFrame:
    """Adds ``into``: the sum of ``size`` over all rows that come before in the order of ``by``.

    Rows are range-partitioned and kept with their partition number. Totals of
    the partitions, one row each, are summed up and added to the running sums
    within. ``by`` should tell rows apart, so that ties can't crowd one partition.
    """
    part = f"{into}_part"
    ranged = cut_lineage(rows.repartitionByRange(*by).withColumn(part, F.spark_partition_id()))
    totals = ranged.groupBy(part).agg(F.sum(size).alias("total"))
    earlier = F.sum("total").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select(part, F.coalesce(earlier, F.lit(0)).alias("earlier"))
    within = F.sum(size).over(Window.partitionBy(part).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.withColumn("within", F.coalesce(within, F.lit(0)))
    return summed.join(starts, part).withColumn(into, F.col("earlier") + F.col("within")).drop(part, "earlier", "within")
