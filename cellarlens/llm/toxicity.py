"""Toxic text: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Training has two steps over one bounded sample of labelled texts.  First, each n-gram
gets the log ratio of how often toxic and other texts contain it; those whose ratio
could be chance are dropped.  Then logistic regression learns weights for the
remaining n-grams, each feature being the ratio where a text contains the n-gram and
0 where it doesn't.  Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, functions as F

from cellarlens.llm.folds import bounded_sample, log_odds_shift, sampling_shares
from cellarlens.llm.ngrams import GramHasher
from cellarlens.llm.texts import map_texts
from cellarlens.session import materialize

SIZES = (3, 4, 5, 6)
_BITS = 22  # n-grams are told apart by this many bits of their hash


@dataclass(frozen=True)
class ToxicityModel:
    """``grams`` are the sorted hashed n-grams that carry a weight."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...] = SIZES


class _Grams:
    """The distinct hashed n-grams of a text, all of them or those of a known list."""

    def __init__(self, sizes: tuple[int, ...], known: np.ndarray | None = None):
        self.hasher = GramHasher(sizes)
        self.known = None
        if known is not None:
            self.known = np.zeros(1 << _BITS, dtype=bool)
            self.known[known] = True

    def __call__(self, text: str | None) -> np.ndarray:
        found = [np.zeros(0, dtype=np.int64)]
        for hashes in self.hasher(text or ""):
            grams = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
            found.append(grams if self.known is None else grams[self.known[grams]])
        return np.unique(np.concatenate(found))


def _count_texts(sizes: tuple[int, ...]):
    """Per task, the number of toxic and of other texts that contain each n-gram."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams_of = _Grams(sizes)
        counts = np.zeros((2, 1 << _BITS), dtype=np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[toxic, grams_of(text)] += 1
        for start in range(0, 1 << _BITS, 1 << 18):  # a part at a time: all at once would need much memory
            seen = start + np.flatnonzero(counts[:, start:start + (1 << 18)].any(axis=0))
            yield pd.DataFrame({"gram": seen, "toxic": counts[1, seen], "other": counts[0, seen]})
    return count


def _ratios(sample: DataFrame, sizes: tuple[int, ...], max_grams: int, min_z: float) -> pd.DataFrame:
    """The n-grams whose share of toxic texts differs from the others' beyond chance, with the log ratio."""
    texts = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, other = F.col("toxic") + 0.5, F.col("other") + 0.5
    ratio = F.log(toxic / (texts.get(1, 0) + 1.0)) - F.log(other / (texts.get(0, 0) + 1.0))
    return (sample.mapInPandas(_count_texts(sizes), "gram long, toxic long, other long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .select("gram", ratio.alias("ratio"), (F.abs(ratio) / F.sqrt(1 / toxic + 1 / other)).alias("z"))
            .where(F.col("z") >= min_z).orderBy(F.desc("z"), "gram").limit(max_grams)
            .toPandas().sort_values("gram"))


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", per_label: int = 5_000,
          max_grams: int = 20_000, min_z: float = 4.0, sizes: tuple[int, ...] = SIZES,
          tasks: int = 8) -> ToxicityModel:
    """Fit on ``docs`` (``id_col``, ``text``) by ``labels`` (``id_col``, ``toxic`` 0 or 1).

    Uses about ``per_label`` documents of each label and at most ``max_grams`` n-grams,
    so the model and the rows it is fitted on have a fixed size; the sampled labels are
    broadcast for the same reason.  Scores are probabilities among all labelled documents,
    whatever share of each label was sampled.  Rows without text or label are ignored.  If one of
    the two labels is missing, the model scores every text by the labels' mean.
    """
    known = labels.select(id_col, F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    shares = sampling_shares(known, "toxic", per_label)
    chosen, shift = bounded_sample(known, "toxic", shares, id_col), log_odds_shift(shares)
    sample = (docs.select(id_col, "text").where("text is not null")
              .join(F.broadcast(chosen), id_col).select("text", "toxic").repartition(tasks).persist())
    try:
        ratios = _ratios(sample, sizes, max_grams, min_z)
        grams, ratio = ratios["gram"].to_numpy(dtype=np.int64), ratios["ratio"].to_numpy(dtype=float)
        share = sample.agg(F.avg("toxic")).first()[0]
        if share in (None, 0.0, 1.0) or not len(grams):
            p = min(max(share or 0.0, 1e-6), 1 - 1e-6)
            return ToxicityModel(grams[:0], ratio[:0], float(np.log(p / (1 - p))) - shift, sizes)

        def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            grams_of = _Grams(sizes, grams)
            for batch in batches:
                yield pd.DataFrame({"toxic": batch["toxic"],
                                    "places": [np.searchsorted(grams, grams_of(t)) for t in batch["text"]]})

        scaled = F.udf(lambda places: SparseVector(len(grams), places, ratio[places]), VectorUDT())
        # stored, so that no task needs a Python worker for this and another for the vectors
        rows = (materialize(sample.mapInPandas(features, "toxic int, places array<int>"), "features")
                .select(F.col("toxic").cast("double").alias("label"), scaled("places").alias("features")))
        fitted = LogisticRegression(maxIter=60, regParam=1e-5, standardization=False).fit(rows)
        return ToxicityModel(grams, fitted.coefficients.toArray() * ratio, float(fitted.intercept) - shift, sizes)
    finally:
        sample.unpersist()


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: likelier toxic) of every row, from the whole ``text``.

    A null or empty text has no n-grams and gets the score of the intercept alone.
    Repeated rows each get a row; other columns are ignored, whatever their names.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams_of = _Grams(model.sizes, model.grams)
        for batch in batches:
            logits = np.array([model.intercept + model.weights[np.searchsorted(model.grams, grams_of(t))].sum()
                               for t in batch["text"]], dtype=float)
            yield pd.DataFrame({id_col: batch[id_col], "score": 1 / (1 + np.exp(-np.clip(logits, -500, 500)))})

    rows = docs.select(id_col, F.col("text").cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return map_texts(rows, run, f"`{id_col}` {kind}, score double")
