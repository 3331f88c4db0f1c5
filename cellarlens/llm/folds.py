"""Deterministic splits and bounded samples of labelled rows."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, functions as F

_BUCKETS = 1 << 30


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of documents that no model may learn labels from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def sampling_shares(rows: DataFrame, label: str, per_label: int) -> dict:
    """For each label, the share of its rows that makes about ``per_label``, 1 where it has fewer.

    The counts come from one aggregate over the label column; one row per label
    reaches the driver.
    """
    return {value: min(1.0, per_label / n) for value, n in rows.groupBy(label).count().collect()}


def log_odds_shift(shares: dict) -> float:
    """By how much sampling ``shares`` of the labels 0 and 1 raises the log-odds of label 1.

    A classifier fitted on the sample gives the odds of the sample; less this shift, they
    are those of all labelled rows, however few of each label were taken.
    """
    return log(shares.get(1, 1.0) / shares.get(0, 1.0))


def bounded_sample(rows: DataFrame, label: str, shares: dict, id_col: str = "doc_id") -> DataFrame:
    """The ``shares`` of the rows of each label.

    A row is in or out by the hash of its id, so a retried task picks the same rows.
    """
    bound = F.lit(0)
    for value, share in shares.items():
        bound = F.when(F.col(label) == value, int(_BUCKETS * share)).otherwise(bound)
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(_BUCKETS)) < bound)
