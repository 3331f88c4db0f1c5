"""Raw purchase CSV files as text lines: header binding, NULL tokens, typing and
quarantine of bad lines.

The input is one row per text line: (file_name, line_no, line), as produced by
``read_landed_lines`` from a landing folder or kept in a lines table.  Each file's
lowest-numbered line is its header, and fields bind to columns by header name, so
files with different column orders or extra columns load into one table.

All parsing is built-in expressions (a quote-aware regular expression splits the
fields; ``try_cast`` and patterns check types).  Headers are one aggregate row per file joined
back to the lines; adaptive execution broadcasts them when few, or splits a file
with a huge share of the lines across tasks when they are many.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from cellarlens.functions.text import is_blank, strip_text
from cellarlens.schemas import CSV_PURCHASE_FIELDS

# Field values that mean "missing" once outer white space is trimmed.
NULL_TOKENS = ("", "NA", "N/A", "NULL")

# Possessive repeats: a quoted field of any length needs no backtracking stack
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?<=^|,)({_QUOTED}|[^,]*)'
_WHOLE_QUOTED = rf'^{_QUOTED}$'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _fields(line: Column) -> Column:
    """The CSV fields of a line as an array of strings.

    Each field starts at the line start or after a comma and is either a quoted
    section (doubled quotes inside) or text up to the next comma.  Quoted fields
    lose their outer quotes and have doubled quotes undone.
    """
    tokens = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    return F.transform(tokens, lambda t: F.when(
        t.rlike(_WHOLE_QUOTED),
        F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')).otherwise(t))


def _field_count(line: Column) -> Column:
    return F.size(F.regexp_extract_all(line, F.lit(_FIELD), 1))


def _is_split_whole(line: Column) -> Column:
    """Whether fields and commas make up the line; text after a closing quote is in neither."""
    tokens = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    return F.length(F.array_join(tokens, ",")) == F.length(line)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: the header's line number and its column names."""
    return (lines.groupBy("file_name")
            .agg(F.min("line_no").alias("header_line_no"),
                 F.min_by("line", "line_no").alias("_header"))
            .withColumn("_header", F.regexp_replace("_header", "^\ufeff", ""))  # byte-order mark
            .select("file_name", "header_line_no",
                    F.transform(_fields(F.col("_header")), lambda h: strip_text(h))
                    .alias("header"),
                    _field_count(F.col("_header")).alias("header_fields")))


def file_row_counts(lines: DataFrame) -> DataFrame:
    """Data rows per file: non-blank lines other than the header, bad lines included.

    A single aggregate per file (partial sums before the shuffle), so a very large
    file costs no more than its share of the scan.
    """
    counts = lines.groupBy("file_name").agg(
        F.count_if(~is_blank("line")).alias("_nonblank"),
        F.min_by("line", "line_no").alias("_header"))
    header_counted = F.when(is_blank("_header"), F.lit(0)).otherwise(F.lit(1))
    return counts.select("file_name", (F.col("_nonblank") - header_counted).cast("bigint")
                         .alias("rows"))


def _typed(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, is-bad flag) of one trimmed field value (NULL stays NULL)."""
    if isinstance(data_type, T.LongType):
        value = F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))
    elif isinstance(data_type, T.DecimalType):
        value = F.when(raw.rlike(_DECIMAL), raw.try_cast(data_type))
    elif isinstance(data_type, T.DateType):
        value = F.when(raw.rlike(_ISO_DATE), raw.try_cast("date"))
    else:
        return raw, F.lit(False)
    return value, raw.isNotNull() & value.isNull()


def parse_purchase_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every data line with its typed fields, a ``bad`` flag and a ``reason``.

    A field that is empty, NA, N/A or NULL after trimming outer white space is NULL;
    other text is kept trimmed, inner spaces and case untouched.  A line is bad when
    its field count differs from its header's or a present field fails its type, or when text follows a closing quote.
    Columns missing from a file's header are NULL.  ``headers`` (as ``file_headers`` gives
    them) is for lines whose headers came earlier; without it, ``lines`` holds them.
    """
    data = (lines.join(file_headers(lines) if headers is None else headers, "file_name", "inner")
            .where((F.col("line_no") > F.col("header_line_no")) & ~is_blank("line"))
            .select("file_name", "line_no", "line", "header", "header_fields",
                    _fields(F.col("line")).alias("_fields"),
                    _field_count(F.col("line")).alias("_count"),
                    _is_split_whole(F.col("line")).alias("_whole")))
    positions = [F.array_position(F.col("header"), name) for name, _ in CSV_PURCHASE_FIELDS]
    known = F.lit(False)
    for position in positions:
        known = known | (position > 0)
    raw_cols = []
    for (name, _), position in zip(CSV_PURCHASE_FIELDS, positions):
        raw = F.when(position > 0,
                     strip_text(F.try_element_at(F.col("_fields"), position.cast("int"))))
        raw_cols.append(F.when(~raw.isin(*NULL_TOKENS), raw).alias(f"_raw_{name}"))
    raw_fields = data.select("file_name", "line_no", "line", "header_fields", "_count", "_whole",
                             known.alias("_known"), *raw_cols)
    typed_cols, problems = [], []
    for name, data_type in CSV_PURCHASE_FIELDS:
        raw = F.col(f"_raw_{name}")
        value, bad = _typed(raw, data_type)
        typed_cols.append(value.cast(data_type).alias(name))
        problems.append(F.when(bad, F.concat(F.lit(f"bad {name}: "), raw)))
    count_problem = F.when(F.col("_count") != F.col("header_fields"), F.format_string(
        "field count %d, header has %d", F.col("_count"), F.col("header_fields")))
    quote_problem = F.when(~F.col("_whole"), F.lit("text after a closing quote"))
    reasons = F.array_compact(F.array(count_problem, quote_problem, *problems))
    unreadable = F.raise_error(F.concat(F.lit("no known column in the header of "),
                                        F.col("file_name")))
    return raw_fields.select(
        "file_name", "line_no", "line",
        *typed_cols,
        F.when(F.col("_known"), F.size(reasons) > 0).otherwise(unreadable.cast("boolean"))
        .alias("bad"),
        F.concat_ws("; ", reasons).alias("reason"))


TYPED_COLUMNS = ["file_name", "line_no"] + [name for name, _ in CSV_PURCHASE_FIELDS]


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("bad")).select(*TYPED_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad")).select("file_name", "line_no", "line", "reason")


def typed_purchase_rows(lines: DataFrame) -> DataFrame:
    """The good data lines as typed purchase rows (repeated lines stay repeated)."""
    return good_rows(parse_purchase_lines(lines))


@dataclass
class LoadReport:
    table: str
    quarantine: str
    per_file: DataFrame


def load_purchase_lines(lines: DataFrame, table: str, quarantine: str,
                        report: str | None = None) -> LoadReport:
    """Replace the typed purchases table and the quarantine with this load's lines.

    The parse is cached for the two writes and released afterwards.  The per-file
    report (data rows, rows loaded, lines set aside) reads the written tables and is
    also stored at ``report`` when given.
    """
    parsed = parse_purchase_lines(lines).persist()
    try:
        good_rows(parsed).write.mode("overwrite").parquet(table)
        bad_lines(parsed).write.mode("overwrite").parquet(quarantine)
    finally:
        parsed.unpersist()
    spark = lines.sparkSession
    loaded = spark.read.parquet(table).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_loaded"))
    set_aside = spark.read.parquet(quarantine).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_quarantined"))
    per_file = (file_row_counts(lines).join(loaded, "file_name", "left")
                .join(set_aside, "file_name", "left")
                .select("file_name", "rows",
                        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
                        F.coalesce("lines_quarantined", F.lit(0)).alias("lines_quarantined")))
    if report:
        per_file.write.mode("overwrite").parquet(report)
        per_file = spark.read.parquet(report)
    return LoadReport(table=table, quarantine=quarantine, per_file=per_file)


def text_rows(reader: DataFrameReader | DataStreamReader, folder: str, glob: str = "*.csv") -> DataFrame:
    """The text lines of a folder's files, each with the split of its file that it was read from."""
    return reader.option("pathGlobFilter", glob).format("text").load(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


def number_lines(rows: DataFrame) -> DataFrame:
    """Lines as ``text_rows`` gives them, numbered from 1 within their file.

    A large file is read in many splits at once.  A split's lines come in order, so its first
    line's running id and the line counts of the splits before it give every line's number:
    one small row per split is joined back, and no file passes through one task.
    """
    counted = rows.withColumn("id", F.monotonically_increasing_id())
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (counted.groupBy("file_name", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .select("file_name", "split", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return counted.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "arrived_at", "line")


def read_landed_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Lines of the CSV files in a landing folder, numbered per file.

    The file's modification time stands for its arrival time.
    """
    return number_lines(text_rows(spark.read, folder, glob))
