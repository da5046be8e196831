"""Time expressions: epoch seconds, floors to a slide, text renderings (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(ts: Column, step_seconds: int) -> Column:
    """Timestamp truncated to whole seconds, then floored to a multiple of the
    step since the epoch."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(step_seconds)))


def round_half_even_seconds(ts: Column) -> Column:
    """Timestamp rounded to the nearest whole second, halves to even."""
    micros = F.unix_micros(ts)
    return F.timestamp_seconds(F.bround(micros.cast("decimal(20,0)") / F.lit(1000000), 0).cast("bigint"))


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds, like ``2024-03-04T00:05:30.000Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def clock_label(ts: Column) -> Column:
    """UTC ``HH:mm:ss`` of a timestamp."""
    return F.date_format(ts, "HH:mm:ss")


def second_text(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
