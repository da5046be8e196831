"""Table writers: the stored layouts read back to the job results."""

from __future__ import annotations

import uuid

from conftest import data_dir
from pyspark.sql import functions as F

from tickflow.plans import means, snapshots, store
from tickflow.session import checkpoint_root


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:10]}"


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_compacted_store_is_partitioned_by_date_and_log_is_untouched(spark):
    root = data_dir("sf0.001")
    before = store.tick_store_compaction(spark, root)
    path = fresh(spark, "compacted")
    store.write_compacted_store(spark, root, path)
    back = spark.read.parquet(path)
    assert "date" in back.columns
    cols = ["symbol_coin", "timestamp", "seq", "batch_id"]
    assert rows(back, cols) == rows(before, cols)
    store.write_compacted_store(spark, root, path)  # a rerun replaces, never appends
    assert spark.read.parquet(path).count() == before.count()


def test_window_means_table_and_history_round_trip(spark):
    root = data_dir("sf0.001")
    path = fresh(spark, "means")
    means.write_window_means(spark, root, path)
    back = spark.read.parquet(path).drop("end_date")
    assert rows(back, ["symbol_coin", "end_time"]) == rows(means.sliding_means(spark, root), ["symbol_coin", "end_time"])
    hist = fresh(spark, "history")
    store.write_symbol_history(spark, root, hist)
    assert spark.read.parquet(hist).count() == store.symbol_history(spark, root).count()


def test_published_messages_land_in_a_folder(spark):
    root = data_dir("sf0.001")
    path = fresh(spark, "wire")
    msgs = snapshots.tick_publish(spark, root)
    snapshots.publish_messages(msgs, path)
    assert spark.read.text(path).count() == msgs.count()


def test_command_line_runs_a_job(spark, capsys):
    from tickflow.__main__ import JOBS, main

    assert main(["--list"], spark) == 0
    assert "sliding_means" in capsys.readouterr().out
    out = fresh(spark, "cli")
    assert main(["minute_bars", "--root", data_dir("sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == JOBS["minute_bars"](spark, data_dir("sf0.001")).count()


def test_reads_from_the_stored_means_table_match_recomputation(spark):
    from tickflow.plans import dashboard

    root = data_dir("sf0.01")
    path = fresh(spark, "stored-means")
    means.write_window_means(spark, root, path)
    cols = ["symbol_coin", "arithmetic_mean", "geometric_mean", "harmonic_mean", "end_time"]
    direct = rows(means.last_closed_window(spark, root), cols)
    stored = rows(means.last_closed_window(spark, root, means_path=path), cols)
    assert len(direct) > 0
    assert [r[0] for r in direct] == [r[0] for r in stored]
    for a, b in zip(direct, stored):
        assert all(abs(x - y) <= 1e-9 * abs(x) for x, y in zip(a[1:4], b[1:4]))
    plan = means.last_closed_window(spark, root, means_path=path)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(end_date" in plan
    cards = dashboard.asset_cards(spark, root, means_path=path)
    assert cards.count() == dashboard.asset_cards(spark, root).count()


def test_jobs_over_the_stored_means_table(spark):
    from tickflow.plans import dashboard

    root = data_dir("sf0.001")
    path = fresh(spark, "stored-means-all")
    means.write_window_means(spark, root, path)
    key = ["symbol_coin", "end_time"]
    assert rows(means.newest_windows(spark, root, means_path=path), key) == rows(means.newest_windows(spark, root), key)
    stored_answers = dashboard.dashboard_aggregate_answers(spark, root, means_path=path).count()
    assert stored_answers == dashboard.dashboard_aggregate_answers(spark, root).count()
    assert dashboard.chart_series(spark, root, means_path=path).count() == dashboard.chart_series(spark, root).count()


def test_command_line_writes_json_lines(spark):
    from tickflow.__main__ import main

    out = fresh(spark, "cli-json")
    assert main(["stale_symbols", "--root", data_dir("sf0.001"), "--out", out, "--format", "json"], spark) == 0
    assert spark.read.json(out).count() == store.stale_symbols(spark, data_dir("sf0.001")).count()


def test_a_busy_symbol_is_shared_among_writing_tasks(spark):
    root, hot = fresh(spark, "busy"), F.col("id") % 3 == 0
    spark.range(9000).select(
        F.col("id").alias("seq"), F.lit(1).cast("bigint").alias("batch_id"),
        F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("S"), F.col("id") % 50)).alias("symbol_coin"),
        F.timestamp_seconds(F.lit(1709500000) + F.col("id")).alias("timestamp"), F.lit(1.5).alias("price"),
    ).write.parquet(f"{root}/tick_store.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write_compacted_store(spark, root, f"{root}/compacted")
        store.write_symbol_history(spark, root, f"{root}/history")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table in ("compacted", "history"):
        task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
        most = spark.read.parquet(f"{root}/{table}").groupBy(task).count().agg(F.max("count")).first()[0]
        assert most <= 2 * 9000 / tasks


def _scanned_rows(frame) -> int:
    """Rows that the last run of ``frame`` read from files."""
    nodes, total = [frame._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if "AdaptiveSparkPlanExec" in node.getClass().getName():
            nodes.append(node.executedPlan())
        elif "QueryStageExec" in node.getClass().getName():
            nodes.append(node.plan())
        if "FileSourceScanExec" in node.getClass().getName():
            total += node.metrics().get("numOutputRows").get().value()
        children = node.children().iterator()
        while children.hasNext():
            nodes.append(children.next())
    return total


def test_a_look_up_of_one_symbol_skips_files_without_it(spark):
    root, path = data_dir("sf0.01"), fresh(spark, "compacted")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write_compacted_store(spark, root, path, "tick_store_month")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    table = spark.read.parquet(path)
    expected = {r.symbol_coin: r for r in store.L.newest_per_symbol(table).collect()}
    for symbol in sorted(expected)[::7]:
        (found,) = store.latest_tick_from_compacted(spark, path, symbol).collect()
        assert (found.timestamp, found.seq) == (expected[symbol].timestamp, expected[symbol].seq)
    assert store.latest_tick_from_compacted(spark, path, "no such symbol").count() == 0
    days = table.groupBy("symbol_coin").agg(F.collect_set("date").alias("days")).orderBy(F.size("days")).first()
    one = table.where(F.col("symbol_coin") == days.symbol_coin)  # the symbol that ticked on the fewest days
    one.collect()
    assert 0 < _scanned_rows(one) <= table.where(F.col("date").isin(days.days)).count() < table.count()
    within = table.where(F.col("symbol_coin") == sorted(expected)[3] + "~")  # between two symbols of the files
    within.collect()
    assert _scanned_rows(within) == 0
