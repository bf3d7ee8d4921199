"""Session settings for running the jobs, and where they keep progress.

Library functions take the caller's ``SparkSession`` and never change its settings, except that
:func:`checkpoint_root` sets ``spark.checkpoint.dir`` when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and coalesces or splits
# shuffle partitions at run time; time-zone-free timestamps stay as stored. Shuffles start wide
# (enough partitions for tens of terabytes of shuffle data at the advisory size) and adaptive
# execution coalesces them to ~256 MB each, so the same settings fit small and large inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "65536",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str, master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``. When the session names none, a folder under the
    warehouse (which a cluster keeps on shared storage) is used and set for the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet to a new folder of the shared checkpoint folder, and read back.

    Cuts the lineage in a form that survives lost executors, and takes less space than
    ``checkpoint()``, whose files are neither columnar nor compressed.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/stored-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
