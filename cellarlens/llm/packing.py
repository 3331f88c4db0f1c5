"""Best-fit packing of tokenized documents into sequences of fixed length.

Planning looks at how many pieces there are of each length, never at the documents: the
longest lengths first, each length fills the open sequences with the least room that
still takes it.  Sequences in the same state are planned as one interval, so a plan has
a few rows per length however many documents there are.  Documents then take the planned
places by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cellarlens.llm.places import numbered
from cellarlens.llm.texts import map_texts
from cellarlens.llm.tokens import WordTokenizer
from cellarlens.session import materialize

_FRAME = 1 << 22  # bytes of token ids that a task gives out at once
PLAN_COLUMNS = ["length", "first_rank", "last_rank", "per_sequence", "first_sequence", "first_offset"]


def token_pieces(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", capacity: int = 4096,
                 end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: its whole text's token ids and ``end_id``, cut every ``capacity`` ids.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers); with
    ``with_ids`` also ``ids``, those bytes.  Null and empty texts are ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")
    columns = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            rows, size = [], 0
            texts = [text or "" for text in batch["text"]]
            for key, ids in zip(batch[id_col], tokenizer.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
                size += len(ids)
                if size >= _FRAME:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    rows = docs.select(id_col, F.col("text").cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return map_texts(rows, run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"
                     + ", ids binary" * with_ids)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces per length), as rows of ``PLAN_COLUMNS``.

    A row places the pieces of one length with ranks ``first_rank`` to ``last_rank``:
    ``per_sequence`` of them in a row from ``first_offset`` on, sequence after sequence.
    """
    rooms: list[int] = []  # amounts of room that open sequences have, ascending
    open_with: dict[int, list[tuple[int, int]]] = {}  # room: intervals (first sequence, how many)
    rows, sequences = [], 0

    def leave_open(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_with:
                insort(rooms, room)
            open_with.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_with[room].pop()
                if not open_with[room]:
                    del open_with[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            placed = min(left, n * each)
            full, rest = divmod(placed, each)
            rows.append((length, rank, rank + placed - 1, each, first, capacity - room))
            leave_open(room - each * length, first, full)
            if rest:
                leave_open(room - rest * length, first + full, 1)
            leave_open(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + placed, left - placed
    return rows


def pack(pieces: DataFrame, *, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes, gapless from offset 0.

    ``pieces`` needs ``length`` (1 to ``capacity``); other columns are kept.  They are stored
    once.  Ranking and planning then read only each piece's number and length, and the rest
    of a piece, its token ids included, moves once, to meet its place.

    The counts per length, at most ``capacity`` rows, are planned on the driver, and the
    plan is broadcast; its size depends on ``capacity`` alone.  Repeated rows each get a
    place of their own.
    """
    spark = pieces.sparkSession
    stored = materialize(pieces.withColumn("row_", F.monotonically_increasing_id()), "pieces")
    counts = {row["length"]: row["count"] for row in stored.groupBy("length").count().collect()}
    # an Arrow table needs no Python workers on the executors, rows in a list do
    planned = spark.createDataFrame(pa.Table.from_pandas(pd.DataFrame(
        plan(counts, capacity), columns=PLAN_COLUMNS, dtype="int64")))
    place = F.col("rank") - F.col("first_rank")
    places = (numbered(stored.select("row_", "length"), "length", "row_", "rank").join(F.broadcast(planned), "length")
              .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
              .select("row_", (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).cast("long").alias("sequence_id"),
                      (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset")))
    return stored.join(places, "row_").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", capacity: int = 4096,
                   end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack whole documents; texts are tokenized once and the pieces stored.

    Only ``id_col`` and ``text`` are read, whatever the other columns are called.
    """
    return pack(token_pieces(docs, tokenizer_path, id_col=id_col, capacity=capacity, end_id=end_id, with_ids=with_ids),
                capacity=capacity)
