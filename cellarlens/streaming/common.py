"""Triggers and stream readers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cellarlens.sources.csv_lines import text_rows

# Landed data is picked up every 15 minutes when the job runs continuously.
DEFAULT_INTERVAL = "15 minutes"


def with_trigger(writer: DataStreamWriter, available_now: bool,
                 interval: str = DEFAULT_INTERVAL) -> DataStreamWriter:
    """Run once over everything available, or keep running on a fixed interval."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def parquet_stream(spark: SparkSession, folder: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files in a folder as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def landed_text_stream(spark: SparkSession, folder: str, glob: str = "*.csv",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of new text files in a landing folder, with the split each was read from.

    The file source's checkpoint lists every file taken, so each is read once
    across restarts.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_rows(reader, folder, glob)
