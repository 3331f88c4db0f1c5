"""Profiles of the summary, for every row ('all') and the profitable rows.

A row is tagged with each subset it belongs to in one pass (a profitable row is in
both), then the numeric columns are unpivoted so that one grouped aggregate per
statistic covers all 16 columns and both subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.operators import profile
from cellarlens.plans.summary import is_profitable
from cellarlens.schemas import NUMERIC_SUMMARY_COLUMNS

SUBSET_KEYS = ["subset", "column_name"]
TEXT_COLUMNS = ("VendorName", "Description")
RAW_SUMMARY_COLUMNS = (
    "VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice", "ActualPrice",
    "Volume", "TotalPurchasedQuantity", "TotalPurchasedDollars", "TotalSalesQuantity",
    "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax", "FreightCost",
)


def with_subsets(summary: DataFrame) -> DataFrame:
    tags = F.when(is_profitable(), F.array(F.lit("all"), F.lit("profitable"))) \
        .otherwise(F.array(F.lit("all")))
    return summary.select("*", F.explode(tags).alias("subset"))


def numeric_long(summary: DataFrame) -> DataFrame:
    return profile.unpivot_numeric(with_subsets(summary), NUMERIC_SUMMARY_COLUMNS, ["subset"])


def summary_describe(summary: DataFrame) -> DataFrame:
    return profile.describe(numeric_long(summary), SUBSET_KEYS)


def summary_histograms(summary: DataFrame, bins: int = 30) -> DataFrame:
    return profile.histogram(numeric_long(summary), SUBSET_KEYS, bins)


def density_curves(summary: DataFrame, points: int = 200) -> DataFrame:
    """Kernel densities of every numeric column, for all rows and the profitable ones."""
    return profile.density_curve(numeric_long(summary), SUBSET_KEYS, points)


def box_stats(summary: DataFrame) -> DataFrame:
    return profile.box_stats(numeric_long(summary), SUBSET_KEYS)


def top_value_counts(summary: DataFrame, k: int = 10) -> DataFrame:
    long = profile.unpivot_text(with_subsets(summary), TEXT_COLUMNS, ["subset"])
    return profile.top_value_counts(long, SUBSET_KEYS, k)


def correlation_matrix(summary: DataFrame) -> DataFrame:
    return profile.correlation_matrix(with_subsets(summary), NUMERIC_SUMMARY_COLUMNS, ["subset"])


def sign_audit(summary: DataFrame) -> DataFrame:
    return profile.sign_audit(summary, NUMERIC_SUMMARY_COLUMNS)


def summary_null_counts(raw_summary: DataFrame) -> DataFrame:
    """NULLs per column of the joined summary before stripping and filling."""
    return profile.null_counts(raw_summary, RAW_SUMMARY_COLUMNS)
