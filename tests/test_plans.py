"""Physical plans: no Python evaluation, pushed-down scans, bounded shuffles."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tickflow.plans import means, store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sliding_means_plan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(means.sliding_means(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Copies removed by address, panes aggregated (both combined map-side),
    # pane partials clustered on symbol and hour block, window partials merged.
    assert text.count("Exchange hashpartitioning") == 4
    assert "Expand" not in text


def test_scan_reads_only_needed_columns(spark):
    df = store.latest_ticks(spark, data_dir("sf0.001")).select("symbol_coin", "price")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text
    store_scan = [line for line in text.splitlines() if "tick_store" in line and "ReadSchema" in line]
    assert store_scan and "name_coin" not in store_scan[0]


def test_scale_settings_size_partitions():
    from tickflow.session import scale_settings

    big = scale_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_settings(10 * 1024 ** 2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
