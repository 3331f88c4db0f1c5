"""Catalog tables: replace, read, type and count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def store_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Replace a catalog table's schema and rows with ``df``."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def typed_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``df`` cast to the declared types, in the declared order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_query(spark: SparkSession, table_or_query: str, args: dict | None = None) -> DataFrame:
    """A catalog table by name, or the result of a (parameterised) SQL query."""
    text = table_or_query.strip()
    if " " not in text:
        return spark.table(text)
    return spark.sql(text, args=args or {})


def catalog_row_counts(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Every table in a database with its row count (one count aggregate per table)."""
    tables = [t for t in spark.catalog.listTables(database) if t.tableType != "VIEW"]
    if not tables:
        return spark.createDataFrame([], "table_name string, rows bigint")
    counts = [spark.table(f"{t.database}.{t.name}" if t.database else t.name)
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(t.name.lower()).alias("table_name"), "rows")
              for t in tables]
    return reduce(lambda a, b: a.unionByName(b), counts)


def numeric_columns(df: DataFrame) -> DataFrame:
    """Only the numeric columns (identifiers included)."""
    return df.select([f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def fill_all(df: DataFrame, value) -> DataFrame:
    """Replace every NULL with one constant, cast to each column's type."""
    return df.select([F.coalesce(F.col(f.name), F.lit(value).cast(f.dataType)).alias(f.name)
                      for f in df.schema.fields])


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a stated order when given (a bounded top-n)."""
    return (df.orderBy(*order) if order else df).limit(n)
