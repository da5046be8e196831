"""Session helpers: UTC time zone, the shared checkpoint folder, local sessions."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All times in this package are UTC; text renderings rely on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints and lineage cuts go below it. On a cluster it must be set
    to a shared folder; only a local session gets a temporary one if it is not.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="tickflow-run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "tickflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs.

    Sets a checkpoint folder only when none is configured.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tickflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return use_utc(spark)


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint, so several branches of a
    job read it once and a lost executor costs no more than what follows."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                   cores: int | None = None) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions are sized so each holds about ``partition_bytes`` of
    decoded rows (at least twice the cores, so every core has work), file
    splits match, adaptive execution coalesces small partitions and splits
    skewed ones, and streams keep their state in RocksDB. Apply with
    ``spark.conf.set`` before the jobs run (the state store before the first
    stream starts).
    """
    partitions = max(1, -(-input_bytes // partition_bytes))
    if cores:
        partitions = max(partitions, 2 * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
