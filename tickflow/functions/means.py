"""Arithmetic, geometric and harmonic means as mergeable aggregate columns.

The geometric mean is computed in log space, so dense windows neither overflow
nor underflow. NULL prices are skipped by all three means; a group whose prices
are all NULL gives NULL. If the least price is 0 the geometric and harmonic
means are 0, and if it is negative both are NULL.

Two forms are offered:

- ``arithmetic_mean(x)``, ``geometric_mean(x)``, ``harmonic_mean(x)``: plain
  aggregate columns for ``groupBy(...).agg(...)``, batch or streaming.
- ``partial_columns`` / ``merge_columns`` / ``finish_columns``: the same means
  split into sums and a minimum, so a job can aggregate small groups first
  (for instance 30 s panes) and merge those partials into larger groups.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MEAN_COLUMNS = ("arithmetic_mean", "geometric_mean", "harmonic_mean")

# Names of the partial-aggregate columns.
N, TOTAL, LOG_TOTAL, INV_TOTAL, LOW = "_n", "_total", "_log_total", "_inv_total", "_low"


def _positive(x: Column) -> Column:
    return F.when(x > F.lit(0.0), x)


def _guarded(n: Column, low: Column, value: Column) -> Column:
    return (
        F.when(n == F.lit(0), F.lit(None).cast("double"))
        .when(low < F.lit(0.0), F.lit(None).cast("double"))
        .when(low == F.lit(0.0), F.lit(0.0))
        .otherwise(value)
    )


def arithmetic_mean(x: Column) -> Column:
    return F.avg(x)


def geometric_mean(x: Column) -> Column:
    n = F.count(x)
    return _guarded(n, F.min(x), F.exp(F.sum(F.ln(_positive(x))) / n))


def harmonic_mean(x: Column) -> Column:
    n = F.count(x)
    return _guarded(n, F.min(x), n / F.sum(F.lit(1.0) / _positive(x)))


def mean_columns(x: Column) -> list[Column]:
    """The three means of ``x``, named as in the window-means table."""
    return [
        arithmetic_mean(x).alias("arithmetic_mean"),
        geometric_mean(x).alias("geometric_mean"),
        harmonic_mean(x).alias("harmonic_mean"),
    ]


def partial_columns(x: Column) -> list[Column]:
    """Mergeable partial state of the three means over the non-NULL ``x``."""
    return [
        F.count(x).alias(N),
        F.sum(x).alias(TOTAL),
        F.sum(F.ln(_positive(x))).alias(LOG_TOTAL),
        F.sum(F.lit(1.0) / _positive(x)).alias(INV_TOTAL),
        F.min(x).alias(LOW),
    ]


def merge_columns() -> list[Column]:
    """Aggregates that merge partial states of several groups into one."""
    return [
        F.sum(N).alias(N),
        F.sum(TOTAL).alias(TOTAL),
        F.sum(LOG_TOTAL).alias(LOG_TOTAL),
        F.sum(INV_TOTAL).alias(INV_TOTAL),
        F.min(LOW).alias(LOW),
    ]


def value_columns(x: Column) -> list[Column]:
    """The partial state of one value, for states that grow row by row."""
    return [
        F.when(x.isNotNull(), 1).otherwise(0).alias(N),
        x.alias(TOTAL),
        F.ln(_positive(x)).alias(LOG_TOTAL),
        (F.lit(1.0) / _positive(x)).alias(INV_TOTAL),
        x.alias(LOW),
    ]


def running_columns(rows: WindowSpec) -> list[Column]:
    """The merged state of all partial states within ``rows`` of each row."""
    return [F.sum(c).over(rows).alias(c) for c in (N, TOTAL, LOG_TOTAL, INV_TOTAL)] + [F.min(LOW).over(rows).alias(LOW)]


def finish_columns() -> list[Column]:
    """The three means from a merged partial state."""
    n, low = F.col(N), F.col(LOW)
    return [
        F.when(n > F.lit(0), F.col(TOTAL) / n).alias("arithmetic_mean"),
        _guarded(n, low, F.exp(F.col(LOG_TOTAL) / n)).alias("geometric_mean"),
        _guarded(n, low, n / F.col(INV_TOTAL)).alias("harmonic_mean"),
    ]
