"""All business questions answered from one stored summary, as one long table of figures."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cellarlens.plans import reports, reports_sql
from cellarlens.plans.summary import profitable_rows

# Each question's report over the profitable rows, and the column that names its rows.
QUESTIONS = {
    "promotion_candidates": (reports.promotion_candidates, "Description"),
    "top_vendors_by_sales": (reports.top_vendors_by_sales, "VendorName"),
    "top_brands_by_sales": (reports.top_brands_by_sales, "Description"),
    "top_vendors_by_profit": (reports.top_vendors_by_profit, "VendorName"),
    "purchase_pareto": (reports.purchase_pareto, "VendorName"),
    "procurement_dependency": (reports.procurement_dependency, "vendor_group"),
    "bulk_price_effect": (reports.bulk_price_effect, "OrderSize"),
    "slow_moving_vendors": (reports.slow_moving_vendors, "VendorName"),
    "unsold_capital_by_vendor": (reports.unsold_capital_by_vendor, "VendorName"),
    "unsold_capital_total": (reports.unsold_capital_total, None),
    "margin_intervals": (reports.margin_intervals, "cohort"),
    "margin_difference_test": (reports.margin_difference_test, None),
}


def long_figures(answer: DataFrame, question: str, key: str | None) -> DataFrame:
    """``answer`` as one row per row and numeric column: question, item, measure, value.

    ``item`` is the row's ``key``, or ``all`` where the answer is a single row without one.
    """
    figures = [F.struct(F.lit(field.name).alias("measure"), F.col(field.name).cast("double").alias("value"))
               for field in answer.schema if isinstance(field.dataType, NumericType)]
    item = F.col(key) if key else F.lit("all")
    return (answer.select(F.lit(question).alias("question"), item.alias("item"), F.explode(F.array(*figures)).alias("figure"))
            .select("question", "item", "figure.measure", "figure.value"))


def stored_answers(summary: DataFrame, questions: Iterable[str] = tuple(QUESTIONS)) -> DataFrame:
    """The answers to ``questions`` from a stored summary alone; no fact table is read."""
    rows = profitable_rows(summary)
    return reduce(DataFrame.union, (long_figures(QUESTIONS[name][0](rows), name, QUESTIONS[name][1]) for name in questions))


def _long_sql(question: str, key: str | None, *measures: str) -> str:
    names = ", ".join(f"'{name}'" for name in measures)
    values = ", ".join(f"{name}::DOUBLE" for name in measures)
    return (f"SELECT '{question}' AS question, {key or repr('all')} AS item, unnest([{names}]) AS measure, "
            f"unnest([{values}]) AS value FROM ({getattr(reports_sql, question.upper())})")


STORED_ANSWERS_SQL = "\nUNION ALL\n".join([
    _long_sql("promotion_candidates", "Description", "TotalSalesDollars", "ProfitMargin", "sales_threshold", "margin_threshold"),
    _long_sql("top_vendors_by_sales", "VendorName", "TotalSalesDollars", "rank"),
    _long_sql("top_brands_by_sales", "Description", "TotalSalesDollars", "rank"),
    _long_sql("top_vendors_by_profit", "VendorName", "GrossProfit", "rank"),
    _long_sql("purchase_pareto", "VendorName", "rank", "TotalPurchasedDollars", "GrossProfit", "MeanSalesDollars",
              "PurchaseContribution", "CumulativeContribution"),
    _long_sql("procurement_dependency", "vendor_group", "PurchaseContribution"),
    _long_sql("bulk_price_effect", "OrderSize", "ordinal", "rows", "UnitPurchasePrice"),
    _long_sql("slow_moving_vendors", "VendorName", "StockTurnOver", "rank"),
    _long_sql("unsold_capital_by_vendor", "VendorName", "UnsoldValue", "rank"),
    _long_sql("unsold_capital_total", None, "UnsoldValue"),
    _long_sql("margin_intervals", "cohort", "n", "mean", "stddev", "lower", "upper"),
    _long_sql("margin_difference_test", None, "n_top", "n_low", "mean_top", "mean_low", "t_stat", "df", "p_value"),
])
