"""tickflow: market price ticks in batch and as streams, on Spark.

The package turns raw asset-list snapshots and raw tick-topic records into typed
ticks, computes arithmetic, geometric and harmonic means per symbol over sliding
event-time windows, keeps ticks and means in keyed tables that are safe to
replay, and answers the latest-price, latest-window, asset-card and chart
queries a dashboard asks.

Layout:

- ``functions``: column expressions (means, time floors, number rendering).
- ``sources``: table readers and the parsers of raw snapshots and topic records.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: whole jobs of ``(spark, root)`` that read tables and return results.
- ``streaming``: Structured Streaming versions of the ingest and means jobs.

``python -m tickflow <job> --root <tables> --out <folder>`` runs one batch job.
"""

from tickflow.settings import WindowSettings, DEFAULT_WINDOWS

__all__ = ["WindowSettings", "DEFAULT_WINDOWS"]
