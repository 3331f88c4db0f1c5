"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints are cut into segments.  Two that differ in few bits must agree closely in
some segment, so each fingerprint enumerates the small Hamming ball around its own value
there, fetches the table's matches and verifies the distance over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from cellarlens.llm.components import components
from cellarlens.llm.texts import map_texts
from cellarlens.session import materialize

_BLOCK = 1 << 16  # shingles counted at once


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(words_per_shingle)))) \
        if len(words) >= words_per_shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _BLOCK):
        octets = hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", words_per_shingle: int = 4) -> DataFrame:
    """``id_col`` and ``fingerprint`` (a long holding the 64 bits) of every row, from the whole ``text``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(text, words_per_shingle) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({id_col: batch[id_col], "fingerprint": found.view(np.int64)})

    rows = docs.select(id_col, F.col("text").cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return map_texts(rows, run, f"`{id_col}` {kind}, fingerprint long")


def segments(count: int, max_bits: int) -> list[tuple[int, int]]:
    """``(mask, radius)`` of each segment such that fingerprints within ``max_bits`` of each
    other are within ``radius`` of each other in at least one segment.

    With ``max_bits = count * a + b``, differing by more than ``a`` bits in each of the
    first ``b + 1`` segments and by ``a`` or more in the others adds up to over ``max_bits``.
    """
    a, b = divmod(max_bits, count)
    edges = [64 * i // count for i in range(count + 1)]
    found = [(((1 << hi) - (1 << lo)), a if i <= b else a - 1)
             for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    return [(mask, radius) for mask, radius in found if radius >= 0]


def _ball(mask: int, radius: int) -> list[int]:
    """Every change of at most ``radius`` of the bits in ``mask``."""
    bits = [1 << i for i in range(64) if mask >> i & 1]
    return [sum(changed) for n in range(radius + 1) for changed in combinations(bits, n)]


def segment_count_for(fingerprints: int, max_bits: int) -> int:
    """How many segments, up to three, make the fewest look-ups and false matches for so many fingerprints.

    A look-up meets about one fingerprint in ``2 ** bits`` of its segment by chance.  It is
    shuffled, so it is taken to cost as much as comparing sixteen matches.  More than three
    segments are so short that texts of one kind often share them.
    """
    def work(count: int) -> float:
        parts = [(mask.bit_count(), radius) for mask, radius in segments(count, max_bits)]
        return sum(sum(comb(bits, n) for n in range(radius + 1)) * (1 + fingerprints / 2 ** bits / 16)
                   for bits, radius in parts)

    return min((3, 2, 1), key=work)


def _keys(places: list[tuple[int, int, int]]) -> Column:
    """One (segment, key) per place: the fingerprint's bits in ``mask`` with those in ``flip`` changed."""
    signed = [tuple(x - (1 << 64) if x >> 63 else x for x in place) for place in places]
    table = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(m).cast("long").alias("mask"),
                               F.lit(f).cast("long").alias("flip")) for s, m, f in signed])
    return F.explode(table)


def links(distinct: DataFrame, max_bits: int = 4, segment_count: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints that differ in at most ``max_bits`` bits, a < b.

    ``distinct`` holds each ``fingerprint`` once.  Every fingerprint is entered in a
    table under its value in each segment, and looks up all values within the segment's
    radius of its own; matches are then verified over all 64 bits.  No pair is missed.
    Fewer segments mean more look-ups and fewer false matches: raise the segment length
    (64 / ``segment_count`` bits) with the logarithm of the number of fingerprints.
    """
    parts = segments(segment_count, max_bits)
    entries = [(i, mask, 0) for i, (mask, _) in enumerate(parts)]
    lookups = [(i, mask, flip) for i, (mask, radius) in enumerate(parts) for flip in _ball(mask, radius)]

    def keyed(places: list[tuple[int, int, int]], name: str) -> DataFrame:
        return (distinct.select(F.col("fingerprint").alias(name), _keys(places).alias("place"))
                .select(name, F.col("place.segment").alias("segment"),
                        F.col(name).bitwiseAND(F.col("place.mask")).bitwiseXOR(F.col("place.flip")).alias("key")))

    return (keyed(lookups, "a").join(keyed(entries, "b"), ["segment", "key"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", words_per_shingle: int = 4,
                    max_bits: int = 4, segment_count: int | None = None) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that a document reaches over links, itself
    included.  Null, empty and word-less texts have fingerprint 0 and are linked like
    any other.  Copies share one fingerprint, which is looked up once, so a group of
    copies costs no more than a single text.  Rows with a null id are fingerprinted but
    never name a group; other columns are ignored, whatever their names.  The number of
    segments follows the number of fingerprints unless given; it never changes the result.
    """
    marked = materialize(fingerprints(docs, id_col, words_per_shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct")
    parts = segment_count or segment_count_for(distinct.count(), max_bits)
    grouped = components(links(distinct, max_bits, parts))
    smallest = (distinct.join(grouped, F.col("fingerprint") == F.col("node"), "left")
                .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    roots = smallest.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = smallest.join(roots, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat an id, one stays.  Only the ids that go are joined with the
    documents; as they are stored first, Spark knows whether they are few enough to be
    broadcast and texts needn't be shuffled.
    """
    found = near_duplicates(docs, id_col, words_per_shingle, max_bits)
    counted = materialize(found.groupBy(id_col, "component_id").agg(F.count("*").alias("n"))
                          .where((F.col("n") > 1) | (F.col(id_col) != F.col("component_id"))), "decisions")
    repeated = counted.where(F.col(id_col) == F.col("component_id")).select(id_col)
    once = docs.join(counted.select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated.distinct(), id_col, "left_semi").dropDuplicates([id_col])
                            .select(docs.columns))
