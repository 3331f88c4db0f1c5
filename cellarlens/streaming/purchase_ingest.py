"""Append purchase CSV lines to the purchases table as they arrive.

Lines come from CSV files landing in a folder, or from any stream of numbered lines.  They
are parsed with the batch loader's rules (header binding, NULL tokens, type checks); good
rows go to ``<table>/batch_id=N`` and bad lines with their reason to
``<quarantine>/batch_id=N``.  The header of each file is kept in ``<headers>/batch_id=N``,
so a file's lines may be spread over many splits and micro-batches.

Overwriting the batch's own folders makes a replayed batch idempotent, and the stream
checkpoint makes each file count once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarlens.session import path_exists
from cellarlens.sources.csv_lines import bad_lines, file_headers, good_rows, number_lines, parse_purchase_lines
from cellarlens.streaming.common import landed_text_stream, with_trigger


def batch_headers(lines: DataFrame, batch_id: int, headers: str) -> DataFrame:
    """The headers of the files in this batch: those known from earlier batches, and new ones, which are stored."""
    spark, own = lines.sparkSession, f"{headers}/batch_id={batch_id}"
    files = lines.select("file_name").distinct()
    if batch_id and path_exists(spark, headers):
        stored = spark.read.option("basePath", headers).schema(
            f"{FILE_HEADERS}, batch_id bigint").parquet(headers).where(F.col("batch_id") < batch_id).drop("batch_id")
        known = stored.join(files, "file_name", "left_semi")
        lines = lines.join(known.select("file_name"), "file_name", "left_anti")
    else:
        known = spark.createDataFrame([], FILE_HEADERS)
    file_headers(lines).write.mode("overwrite").parquet(own)
    return known.unionByName(spark.read.schema(FILE_HEADERS).parquet(own))


FILE_HEADERS = "file_name string, header_line_no bigint, header array<string>, header_fields int"


def ingest_batch(lines: DataFrame, batch_id: int, table: str, quarantine: str, headers: str) -> None:
    """Parse one micro-batch of lines (file_name, line_no, line) and replace that batch's output.

    A file's header is its first line in the first batch that has any of its lines.
    """
    parsed = parse_purchase_lines(lines, batch_headers(lines, batch_id, headers)).persist()
    try:
        good_rows(parsed).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        bad_lines(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    finally:
        parsed.unpersist()


def start_line_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Start the ingest of a stream of lines; with ``available_now`` it stops when caught up.

    The stream has numbered lines (file_name, line_no, line), or lines as
    ``landed_text_stream`` reads them, which are numbered here.  The lines of a file arrive
    in order.  ``table``, ``quarantine`` and ``checkpoint`` belong together: output folders
    are named by batch id, and a new checkpoint starts the ids again from 0.
    """
    numbered = "line_no" in lines.columns

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch if numbered else number_lines(batch), batch_id, table, quarantine, f"{checkpoint}-headers")

    writer = (lines.writeStream.queryName("purchase_ingest").option("checkpointLocation", checkpoint).foreachBatch(run))
    return with_trigger(writer, available_now).start()


def start_purchase_ingest(spark: SparkSession, landing: str, table: str, quarantine: str,
                          checkpoint: str, available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest of CSV files landing in a folder; each file is taken whole, however many splits it has."""
    return start_line_ingest(landed_text_stream(spark, landing, max_files_per_trigger=max_files_per_trigger),
                             table, quarantine, checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The purchases appended so far (all batches), without the batch column."""
    return spark.read.parquet(table).drop("batch_id")
