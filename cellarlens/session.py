"""Session settings and shared storage locations.

Jobs that store tables or cut lineage write under the folder the cluster names in
``spark.checkpoint.dir``.  Where that setting is absent, a folder under the warehouse
takes its place.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings that matter for the plans in this library: adaptive execution (runtime
# re-planning, size-checked broadcast joins, skew splitting, partition coalescing)
# and ANSI arithmetic, so overflow and bad casts fail instead of yielding NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Extra settings for large clusters reading many terabytes: bigger scan splits and
# shuffle partitions sized by AQE from the measured data rather than a fixed count.
LARGE_CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
}


def build_session(app_name: str = "cellarlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Where
    neither is set, a folder under ``spark.sql.warehouse.dir`` is used and registered,
    unless that lies on a local disk of a cluster: executors would each write to their
    own disk and later reads would miss rows, so this raises ``ValueError``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    folder = warehouse_folder(spark.conf.get("spark.sql.warehouse.dir"),
                              spark.sparkContext.master)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def warehouse_folder(warehouse: str, master: str) -> str:
    """The intermediate-data folder of a warehouse that every executor of ``master`` sees."""
    on_one_machine = master.split("[")[0] == "local"
    if not on_one_machine and urlparse(warehouse).scheme in ("", "file"):
        raise ValueError(
            f"spark.checkpoint.dir is not set and the warehouse {warehouse} is a local path: "
            "name a folder that all executors share in spark.checkpoint.dir")
    return f"{warehouse.rstrip('/')}/_intermediate"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/cellarlens/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stored"):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used for a table that several later passes read (such as the summary under the
    quantile and profile passes): they scan the stored rows instead of re-running
    the joins and aggregates, the scans prune columns and take pushed-down filters,
    adaptive execution sees the real size, and a lost executor recomputes from the
    stored copy.  Each call writes a new folder; the shared folder's retention
    policy removes old ones.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark knows."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
