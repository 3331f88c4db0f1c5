"""Language identification with bit-sliced Bloom filters of character n-grams.

One Bloom filter per language, stored side by side: position ``p`` of the table holds
one bit per language, so a single look-up answers for all of them.  An n-gram's
positions are combined with AND, which leaves the bit of every language that contains
the n-gram.  A text's hits are counted per language, each count is corrected for the
share of hits that the filter's fill would give by chance, and the largest wins.

Training reads a bounded sample of labelled texts; identification reads every text
whole, as arrays of n-gram hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from cellarlens.llm.folds import bounded_sample, sampling_shares
from cellarlens.llm.ngrams import GramHasher
from cellarlens.llm.texts import map_texts

UNKNOWN = "und"
SIZES = (2, 3, 4, 5)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[p, k // 8]`` has bit ``k % 8`` set where ``languages[k]``'s filter has position ``p`` set."""

    languages: tuple[str, ...]
    masks: np.ndarray  # (positions, ceil(languages / 8)), uint8; positions is a power of two
    sizes: tuple[int, ...] = SIZES

    def positions(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two filter positions of each n-gram, from the two halves of its hash."""
        last = np.uint64(len(self.masks) - 1)
        return hashes & last, (hashes >> np.uint64(32)) & last

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of the languages that contain it."""
        first, second = self.positions(hashes)
        return self.masks[first] & self.masks[second]

    def per_language(self, masks: np.ndarray) -> np.ndarray:
        """How many rows of ``masks`` have each language's bit."""
        return np.array([np.count_nonzero(masks[:, k // 8] & np.uint8(1 << k % 8))
                         for k in range(len(self.languages))], dtype=np.int64)

    def chance(self) -> np.ndarray:
        """Per language, the share of n-grams it lacks that pass its filter all the same."""
        return (self.per_language(self.masks) / len(self.masks)) ** 2


_AT_ONCE = 1 << 21  # n-grams that are sorted and counted together


def _count_grams(sizes: tuple[int, ...]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = GramHasher(sizes)

        def counted(lang: str, found: list[np.ndarray]) -> pd.DataFrame:
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            return pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found, size = [], 0
                for text in texts:
                    for hashes in hasher(text):
                        found.append(hashes)
                        size += len(hashes)
                    if size >= _AT_ONCE:
                        yield counted(lang, found)
                        found, size = [], 0
                if found:
                    yield counted(lang, found)
    return count


def train(labelled: DataFrame, *, id_col: str = "doc_id", docs_per_language: int = 2_000,
          grams_per_language: int = 20_000, sizes: tuple[int, ...] = SIZES,
          positions: int = 1 << 19) -> LanguageFilters:
    """Fit filters from columns ``id_col``, ``text`` and ``lang``; rows lacking text or lang are ignored.

    Reads about ``docs_per_language`` texts of each language and keeps each language's
    ``grams_per_language`` most frequent n-grams, so what reaches the driver is bounded
    by the number of languages.  Without a labelled row there are no languages, and
    every text is then ``und``.
    """
    rows = labelled.select(id_col, "text", "lang").where("text is not null and lang is not null")
    counts = (bounded_sample(rows, "lang", sampling_shares(rows, "lang", docs_per_language), id_col).select("text", "lang")
              .mapInPandas(_count_grams(sizes), "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    found = ranked.where(F.col("rank") <= grams_per_language).select("lang", "gram").toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    masks = np.zeros((positions, max(1, -(-len(languages) // 8))), dtype=np.uint8)
    filters = LanguageFilters(languages, masks, sizes)
    for k, lang in enumerate(languages):
        grams = found.loc[found["lang"] == lang, "gram"].to_numpy(dtype=np.int64).view(np.uint64)
        for places in filters.positions(grams):
            masks[places, k // 8] |= np.uint8(1 << k % 8)
    return filters


def identify(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every row, from the whole ``text``.

    ``score`` is the share of the text's n-grams that belong to the language, between 0
    and 1.  A text that is null, empty or without a letter gets ``und`` and 0; equal
    counts go to the alphabetically first language.  Repeated rows each get a row, and
    other columns of ``docs`` are ignored, whatever their names.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, chance = GramHasher(filters.sizes), filters.chance()

        def predict(text: str | None) -> tuple[str, float]:
            hits, grams = np.zeros(len(filters.languages), dtype=np.int64), 0
            for hashes in hasher(text or ""):
                hits += filters.per_language(filters.containing(hashes))
                grams += len(hashes)
            if not grams or not filters.languages:
                return UNKNOWN, 0.0
            share = np.clip((hits / grams - chance) / (1 - chance), 0, 1)
            best = int(share.argmax())
            return filters.languages[best], float(share[best])

        for batch in batches:
            found = [predict(text) for text in batch["text"]]
            yield pd.DataFrame({id_col: batch[id_col], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found]})

    rows = docs.select(id_col, F.col("text").cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return map_texts(rows, run, f"`{id_col}` {kind}, lang_pred string, score double")
