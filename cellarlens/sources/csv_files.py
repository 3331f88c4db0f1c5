"""CSV files on disk: typed reads, per-file row counts and manifest loads."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions.text import strip_text
from cellarlens.sources.csv_lines import NULL_TOKENS, file_row_counts, read_landed_lines


# Types that a column of CSV text may turn out to have, the narrowest first
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def header_layouts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The distinct header lines of the CSV files at ``path``, each with its files.

    The driver gets one header and path per file, as many as it lists to read the files.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"))
    layouts: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).orderBy("file").collect():
        layouts.setdefault(row["header"].removeprefix("\ufeff"), []).append(row["file"])
    return layouts


def infer_types(text: DataFrame) -> DataFrame:
    """``text`` with each column cast to the first of ``INFERRED_TYPES`` that all its values fit.

    NULLs fit any type, so missing-value tokens that were nulled before don't turn a number
    column into text.  Columns without values stay text.
    """
    def misfits(name: str, kind: str) -> Column:
        value = F.trim(F.col(f"`{name}`"))
        fits = value.try_cast(kind).isNotNull()
        if kind in ("date", "timestamp"):
            fits = fits & value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")
        return F.count_if(value.isNotNull() & ~fits)

    tests = [(name, kind) for name in text.columns for kind in INFERRED_TYPES]
    found = text.agg(*(F.count(F.col(f"`{name}`")) for name in text.columns),
                     *(misfits(name, kind) for name, kind in tests)).first()
    filled = dict(zip(text.columns, found, strict=False))
    fitting: dict[str, str] = {}
    for (name, kind), bad in zip(tests, found[len(text.columns):], strict=True):
        if filled[name] and not bad:
            fitting.setdefault(name, kind)
    return text.select(*(F.trim(F.col(f"`{name}`")).cast(fitting[name]).alias(name) if name in fitting
                         else F.col(f"`{name}`") for name in text.columns))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read headed CSV files with doubled-quote escaping and several NULL tokens.

    Files with the same header are read together, and their columns are put side by side by
    name, so files may have their columns in different orders or lack some.

    Spark's ``nullValue`` takes one token, so every column is read as text, fields equal to
    a NULL token after trimming become NULL, and then columns are cast: to ``schema`` when
    given, else to the types that their values fit.  Under ANSI mode a value that does not
    fit its type in ``schema`` fails the read.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
    parts = []
    for files in header_layouts(spark, path).values():
        raw = reader.csv(files)
        parts.append(raw.select([F.when(~strip_text(F.col(f"`{c}`")).isin(*null_tokens), F.col(f"`{c}`"))
                                 .alias(c.removeprefix("\ufeff")) for c in raw.columns]))
    if not parts:  # only empty files
        return reader.csv(path) if schema is None else spark.createDataFrame([], schema)
    nulled = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if schema is None:
        return infer_types(nulled)
    return nulled.select([
        (F.col(f"`{f.name}`") if f.name in nulled.columns else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_file_counts(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Data rows per CSV file in a folder; files with only a header, or empty, give 0."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
               .select(F.col("_metadata.file_name").alias("file_name")))
    counts = file_row_counts(read_landed_lines(spark, folder, glob))
    return (listing.join(counts, "file_name", "left")
            .select("file_name", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")))


@dataclass
class LoadedTable:
    table: str
    location: str
    rows: int


def manifest_ingest(spark: SparkSession, manifest: dict[str, str], target_dir: str,
                    schemas: dict[str, T.StructType] | None = None) -> list[LoadedTable]:
    """Load each listed CSV path into a Parquet table ``target_dir/<table>``.

    Each table is replaced; its row count is observed during the write (no second
    pass).  The first failure stops the load and raises.
    """
    loaded = []
    for table, path in manifest.items():
        observation = Observation(f"load_{table}")
        df = read_csv(spark, path, (schemas or {}).get(table))
        location = f"{target_dir.rstrip('/')}/{table}"
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
            .parquet(location)
        loaded.append(LoadedTable(table, location, int(observation.get["rows"])))
    return loaded
