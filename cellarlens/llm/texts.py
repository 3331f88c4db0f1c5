"""Python steps over whole texts that hold few of them at a time.

Spark hands a task thousands of rows at once.  Turned into Python strings together, they
take several times their size, and the worker process keeps that memory for later tasks.
Here they stay in Arrow and become frames of a few megabytes, one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_AT_ONCE = 1 << 22  # bytes of rows in a frame; a longer row is a frame by itself


def _small_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = max(1, batch.num_rows * _AT_ONCE // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows).to_pandas(integer_object_nulls=True, use_threads=False)


def map_texts(rows: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
              schema: str) -> DataFrame:
    """``rows.mapInPandas(run, schema)``, with frames of about 4 MB however many rows Spark hands over at once."""
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in run(_small_frames(batches)):
            yield pa.RecordBatch.from_pandas(frame, schema=columns, preserve_index=False, nthreads=1)
        pa.default_memory_pool().release_unused()  # the worker process stays for other tasks

    return rows.mapInArrow(convert, schema)
