"""Stored tables that are replaced as a whole while others read them.

Every write makes a new version beside the earlier ones.  A version counts once its write
has committed, which is marked by a single file, so a reader gets the whole old table or the
whole new one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

DONE = "_SUCCESS"  # the file that a committed write leaves


def _files(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def write_version(df: DataFrame, table: str, number: int) -> str:
    """Store ``df`` as version ``number`` of ``table``; written again, a number's later write counts."""
    path = f"{table}/version-{number:012d}-{time.time_ns()}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    return path


def committed(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Number and folder of each committed version of ``table``, the latest last."""
    target, files = _files(spark, f"{table}/version-*/{DONE}")
    found = sorted(str(status.getPath().getParent()) for status in files.globStatus(target) or [])
    return [(int(path.rsplit("-", 2)[1]), path) for path in found]


def read_version(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of ``table``."""
    found = committed(spark, table)
    if not found:
        raise FileNotFoundError(f"no version of {table} has been written")
    return spark.read.parquet(found[-1][1])


def drop_oldest(spark: SparkSession, written: list[str], keep: int = 3) -> None:
    """Delete all but the last ``keep`` of the versions in ``written``, which this run wrote itself."""
    while len(written) > keep:
        target, files = _files(spark, written.pop(0))
        files.delete(target, True)
