"""Windowed price statistics per symbol: sliding and tumbling means, counts.

Batch plan for sliding windows (window = ``panes`` consecutive slides):

1. remove exact record copies by address (an aggregate, combined map-side);
2. aggregate each slide-long pane into mergeable partial sums (combined
   map-side as well, so a crowded pane is never gathered raw);
3. hash-partition the pane partials (one row per pane) on
   ``(symbol_coin, hour block)``;
4. copy each pane's partials to the ``panes`` windows that contain it and
   merge them per ``(symbol_coin, window)``: the map-side partial aggregate
   already merges all panes of a block, so the last shuffle carries about one
   row per window.

Never ten copies of every tick cross a shuffle, and no step gathers the raw
rows of a symbol, a pane or a copied record in one task. The result equals
``groupBy(window(timestamp, duration, slide), symbol_coin)`` on the distinct
records, which is what the streaming job uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import means as M
from tickflow.settings import DEFAULT_WINDOWS, WindowSettings
from tickflow.sources.topic import ADDRESS, distinct_records

WINDOW_MEANS_COLUMNS = ("symbol_coin", *M.MEAN_COLUMNS, "start_time", "end_time")


def _with_pane(ticks: DataFrame, step: int, keep: tuple[str, ...] = ()) -> DataFrame:
    s = F.unix_seconds("timestamp")
    cols = ["symbol_coin", "price", *keep]
    cols += [c for c in ADDRESS if c in ticks.columns and c not in cols]
    return ticks.select(*cols, (s - F.pmod(s, F.lit(step))).alias("_pane"))


def pane_partials(ticks: DataFrame, step: int, deduplicate: bool = True,
                  block_seconds: int | None = None) -> DataFrame:
    """Partial mean state and tick counts per ``(symbol_coin, _pane)``.

    ``_pane`` is the epoch second at which the step-long pane starts.
    ``deduplicate`` removes exact record copies by record address first.
    Both steps are aggregates that Spark combines map-side, so neither a
    record copied many times nor a crowded pane reaches one task whole. With
    ``block_seconds`` (a multiple of ``step``), the pane partials (one row per
    pane) are then hash-partitioned on ``(symbol_coin, block)``, so one task
    holds every pane of a block.
    """
    panes = _with_pane(ticks, step)
    if deduplicate and all(c in panes.columns for c in ADDRESS):
        panes = distinct_records(panes)
    partials = panes.groupBy("symbol_coin", "_pane").agg(
        F.count(F.lit(1)).alias("_ticks"), *M.partial_columns(F.col("price")))
    if block_seconds:
        if block_seconds % step:
            raise ValueError("block length must be a multiple of the pane length")
        block = F.col("_pane") - F.pmod(F.col("_pane"), F.lit(block_seconds))
        partials = partials.repartition(F.col("symbol_coin"), block)
    return partials


def sliding_partials(ticks: DataFrame, settings: WindowSettings = DEFAULT_WINDOWS,
                     deduplicate: bool = True, block_seconds: int = 3600) -> DataFrame:
    """Merged partial state per ``(symbol_coin, _start)`` over sliding windows.

    Pane partials are clustered on ``(symbol, hour block)``: each task holds
    all panes of its blocks, so the map-side partial aggregate merges the
    contributions of neighbouring panes to the same window before the
    shuffle, which then carries about one row per window instead of ten per
    pane.
    """
    block = block_seconds if block_seconds % settings.slide == 0 else None
    panes = pane_partials(ticks, settings.slide, deduplicate, block)
    back = (settings.panes - 1) * settings.slide
    starts = F.sequence(F.col("_pane") - F.lit(back), F.col("_pane"), F.lit(settings.slide))
    spread = panes.select("*", F.explode(starts).alias("_start")).drop("_pane")
    return spread.groupBy("symbol_coin", "_start").agg(
        F.sum("_ticks").alias("_ticks"), *M.merge_columns()
    )


def _window_bounds(duration: int):
    return (
        F.timestamp_seconds(F.col("_start")).alias("start_time"),
        F.timestamp_seconds(F.col("_start") + F.lit(duration)).alias("end_time"),
    )


def sliding_means(ticks: DataFrame, settings: WindowSettings = DEFAULT_WINDOWS,
                  deduplicate: bool = True) -> DataFrame:
    """Three means of price per symbol over every sliding window with a tick.

    ``ticks`` needs ``symbol_coin``, ``timestamp``, ``price`` and, for
    de-duplication, the record address. Duplicate ticks at other addresses
    count each time.
    """
    merged = sliding_partials(ticks, settings, deduplicate)
    return merged.select("symbol_coin", *M.finish_columns(), *_window_bounds(settings.duration))


def window_tick_counts(ticks: DataFrame, settings: WindowSettings = DEFAULT_WINDOWS,
                       deduplicate: bool = True) -> DataFrame:
    """Ticks and priced ticks per symbol and sliding window, to find thin windows."""
    merged = sliding_partials(ticks, settings, deduplicate)
    return merged.select(
        "symbol_coin", *_window_bounds(settings.duration),
        F.col("_ticks").cast("bigint").alias("ticks"), F.col(M.N).cast("bigint").alias("priced"),
    )


def tumbling_means(ticks: DataFrame, seconds: int = 60, deduplicate: bool = True) -> DataFrame:
    """Three means per symbol over non-overlapping, epoch-aligned windows."""
    if seconds <= 0 or 86400 % seconds:
        raise ValueError("window length must be positive and divide a day")
    panes = pane_partials(ticks, seconds, deduplicate)
    return panes.select(
        "symbol_coin", *M.finish_columns(),
        F.timestamp_seconds(F.col("_pane")).alias("start_time"),
        F.timestamp_seconds(F.col("_pane") + F.lit(seconds)).alias("end_time"),
    )


def symbol_means(ticks: DataFrame, deduplicate: bool = True, pane_seconds: int = 3600) -> DataFrame:
    """Tick count and three means of each symbol over its whole history.

    Pane partials are merged per symbol with map-side combining, so a symbol
    holding a large share of all ticks never lands in one task whole.
    """
    panes = pane_partials(ticks, pane_seconds, deduplicate)
    merged = panes.groupBy("symbol_coin").agg(F.sum("_ticks").alias("_ticks"), *M.merge_columns())
    return merged.select(
        "symbol_coin", F.col("_ticks").cast("bigint").alias("ticks"), *M.finish_columns()
    )


def window_means_direct(ticks: DataFrame, settings: WindowSettings = DEFAULT_WINDOWS) -> DataFrame:
    """Sliding means with Spark's ``window`` grouping, as streams compute them.

    Expects ticks that are already distinct records.
    """
    grouped = ticks.groupBy(
        F.window("timestamp", settings.spark_duration(), settings.spark_slide()), "symbol_coin"
    ).agg(*M.mean_columns(F.col("price")))
    return grouped.select(
        "symbol_coin", *M.MEAN_COLUMNS,
        F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"),
    )


def window_ending(ticks: DataFrame, end: Column, settings: WindowSettings = DEFAULT_WINDOWS,
                  deduplicate: bool = True) -> DataFrame:
    """The three means of every symbol's window ``[end - duration, end)``.

    Equals the ``sliding_means`` rows with that ``end_time``, but only the
    ticks of one window are aggregated: the time filter runs before any
    shuffle.
    """
    start = F.timestamp_seconds(F.unix_seconds(end) - F.lit(settings.duration))
    inside = ticks.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    if deduplicate and all(c in inside.columns for c in ADDRESS):
        inside = distinct_records(inside)
    return inside.groupBy("symbol_coin").agg(*M.mean_columns(F.col("price"))).select(
        "symbol_coin", *M.MEAN_COLUMNS, start.alias("start_time"), end.alias("end_time")
    )


def newest_window_per_symbol(ticks: DataFrame, settings: WindowSettings = DEFAULT_WINDOWS,
                             deduplicate: bool = True) -> DataFrame:
    """Each symbol's sliding window with the greatest end time.

    That window starts at the symbol's last pane and holds only that pane's
    ticks, so pane partials and a per-symbol top-1 (reduced map-side) suffice;
    the result equals the newest row of ``sliding_means``.
    """
    from tickflow.operators.latest import top1

    panes = pane_partials(ticks, settings.slide, deduplicate)
    last = top1(panes, ["symbol_coin"], [F.col("_pane").desc()])
    return last.select(
        "symbol_coin", *M.finish_columns(),
        F.timestamp_seconds(F.col("_pane")).alias("start_time"),
        F.timestamp_seconds(F.col("_pane") + F.lit(settings.duration)).alias("end_time"),
    )
