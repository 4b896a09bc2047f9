"""Session settings and the shared scratch location.

Every job in this package writes either to a lake root given by the caller or to a fresh
folder under the cluster's shared checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time, adaptive execution with runtime
#: broadcast conversion and skew-join splitting, and dynamic partition overwrite so a
#: write replaces only the partitions its rows touch.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(input_bytes: int, executor_cores: int, executors: int) -> dict[str, str]:
    """Sizing for a cluster run over about ``input_bytes`` of vendor Parquet.

    One shuffle partition per GiB of input, never fewer than three per core: column
    pruning and map-side combining (repeated deliveries, partial aggregates) shrink what
    is shuffled well below the input, and adaptive execution merges partitions toward
    256 MB and splits skewed ones above 1 GB. Scan splits are 256 MB, which a task reads
    within its share of executor memory. Example: 100 TB on 1000 executors of 8 cores
    gives about 93,000 shuffle partitions."""
    cores = max(1, executor_cores * executors)
    partitions = max(3 * cores, -(-input_bytes // (1 << 30)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
    }


def build_session(master: str | None = None, app_name: str = "marketspark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the cluster.

    Read from the session; when it is unset (a local session), one is created under the
    session's warehouse directory and registered, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_marketspark_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh, never reused folder under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def resolve_lake(spark: SparkSession, lake_root: str | None, label: str) -> str:
    """The lake root a job writes to: the caller's, else a fresh scratch folder."""
    return lake_root.rstrip("/") if lake_root else scratch_root(spark, label)
