"""Checked sizes for join sides that are to be broadcast.

Spark's static size estimates can be far off for generated rows (an explode
multiplies rows but not the estimate), so small per-key tables are broadcast
explicitly, after a bounded count proves they are small; otherwise the join
is left to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows

