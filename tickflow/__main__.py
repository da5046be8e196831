"""Run one batch job from the command line and write its result.

    python -m tickflow sliding_means --root /data/tables --out /data/out/means
    python -m tickflow --list

The session comes from ``spark-submit`` (or a local one when run directly);
the result is written as Parquet, or as JSON lines with ``--format json``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickflow.plans import dashboard, means, snapshots, store, stored_reads, ticks
from tickflow.session import use_utc

JOBS = {
    f.__name__: f
    for f in (
        ticks.tick_decode, ticks.tick_message_rejects, ticks.price_text_audit, ticks.duplicate_tick_keys,
        ticks.late_tick_audit, means.sliding_means, means.window_assignment, means.window_tick_counts,
        means.tumbling_means, means.symbol_means, means.arithmetic_mean, means.geometric_mean,
        means.harmonic_mean, means.newest_windows, means.last_closed_window, means.minute_bars,
        means.approx_price_quantiles, store.tick_store_compaction, store.latest_ticks,
        store.latest_tick_for_symbol, store.symbol_history, store.stale_symbols, store.tick_gaps,
        snapshots.snapshot_scan, snapshots.snapshot_explode, snapshots.snapshot_ingest,
        snapshots.snapshot_rejects, snapshots.tick_publish, snapshots.poll_quality, snapshots.catalogue_scan,
        snapshots.catalogue_links, snapshots.catalogue_lookup, snapshots.catalogue_without_ticks,
        snapshots.unlisted_symbols, snapshots.symbol_identity_variants, dashboard.asset_cards,
        dashboard.card_staleness, stored_reads.decoded_tick_table, stored_reads.stored_means_reads,
        stored_reads.compacted_store_reads,
        dashboard.card_report, dashboard.chart_series, dashboard.dashboard_price_answers,
        dashboard.dashboard_aggregate_answers, dashboard.response_export_ticks, dashboard.response_export_means,
    )
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickflow", description="Run one tickflow batch job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--root", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (replaced)")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--ticks", help="decoded tick folder (ticks.write_decoded) to read instead of the topic")
    parser.add_argument("--means", help="stored window-means table (means.write_window_means) to read")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.root or not args.out:
        parser.error("a known job, --root and --out are required")
    spark = spark or SparkSession.builder.appName(f"tickflow-{args.job}").getOrCreate()
    use_utc(spark)
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    options = {}
    for flag, name in ((args.ticks, "ticks_path"), (args.means, "means_path")):
        if flag:
            if name not in params:
                parser.error(f"{args.job} does not take --{name.split('_')[0]}")
            options[name] = flag
    result = job(spark, args.root, **options)
    writer = result.write.mode("overwrite")
    if args.format == "json":
        writer.json(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
