"""A relational database as sink and source through Spark's JDBC data source.

Writes replace the table; reads split a numeric column's range over parallel
partitions, each partition one bounded query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df`` (each partition writes in batches)."""
    df.write.mode("overwrite").option("batchsize", batch_size) \
        .jdbc(url, table, properties=properties or {})


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str,
                     lower: int, upper: int, partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def export_and_read_back(df: DataFrame, url: str, table: str, column: str, partitions: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the database, then read it back over ranges of ``column``.

    The range bounds are the column's minimum and maximum, one small aggregate.
    """
    write_jdbc(df, url, table, properties)
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lower = int(bounds.lo) if bounds.lo is not None else 0
    upper = int(bounds.hi) + 1 if bounds.hi is not None else 1
    return read_jdbc_ranges(df.sparkSession, url, table, column, lower, upper, partitions, properties)
