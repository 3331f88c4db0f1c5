"""Read the input tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cellarlens.schemas import INPUT_TABLES

ANALYSED_TABLES = ("purchases", "purchase_prices", "store_sales", "vendor_invoice")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str,
                names: Iterable[str] = ANALYSED_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def load_all_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, base_dir, INPUT_TABLES)
