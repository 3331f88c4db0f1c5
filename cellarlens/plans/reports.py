"""The business questions, asked of the profitable rows of the summary.

Every report is a lazy plan over a summary DataFrame (built in the same plan or read
from the stored table).  Reports group by the stripped names, so spellings that
differ only in padding merge here; rows with a NULL group name are left out.
Quantile thresholds are exact (see ``cellarlens.operators.quantiles``) and reach
the rows as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.labels import compact_amount
from cellarlens.functions.numeric import exact_mean, exact_total, safe_ratio
from cellarlens.operators.attach import attach_stats
from cellarlens.operators.inference import mean_confidence_interval, welch_t_test
from cellarlens.operators.profile import box_stats, density_curve, histogram
from cellarlens.operators.quantiles import column_quantiles, quantile_buckets, quantile_row
from cellarlens.operators.ranking import largest, running_total, share_of_total, smallest
from cellarlens.schemas import WIDE_CENTS, WIDE_MONEY
from cellarlens.session import materialize

ORDER_SIZES = ("Small", "Medium", "Large")
COHORTS = ("top", "low")


def _named(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col(name).isNotNull())


def brand_performance(rows: DataFrame) -> DataFrame:
    """Per description: total sales and the plain (unweighted) mean row margin."""
    return (_named(rows, "Description").groupBy("Description")
            .agg(F.sum("TotalSalesDollars").cast(WIDE_CENTS).alias("TotalSalesDollars"),
                 exact_mean("ProfitMargin").alias("ProfitMargin")))


def promotion_candidates(rows: DataFrame, sales_q: float = 0.15,
                         margin_q: float = 0.85) -> DataFrame:
    """Brands whose sales are at or below the low quantile of brand sales and whose
    mean margin is at or above the high quantile of brand margins.

    Brand means are stored once, so a brand that sets a threshold is compared with the
    very number it gave and not with a sum added up in another order."""
    brands = materialize(brand_performance(rows), "brands")
    thresholds = column_quantiles(brands, {"TotalSalesDollars": [(sales_q, "sales_threshold")],
                                           "ProfitMargin": [(margin_q, "margin_threshold")]})
    flagged = attach_stats(brands, thresholds)
    return (flagged.where((F.col("TotalSalesDollars").cast("double") <= F.col("sales_threshold"))
                          & (F.col("ProfitMargin") >= F.col("margin_threshold")))
            .select("Description", "TotalSalesDollars", "ProfitMargin",
                    "sales_threshold", "margin_threshold"))


def top_by_total(rows: DataFrame, name: str, measure: str, k: int = 10) -> DataFrame:
    """The k names with the largest exact sum of ``measure``; rank 1 is largest."""
    totals = (_named(rows, name).groupBy(name)
              .agg(F.sum(measure).cast(WIDE_CENTS).alias(measure)))
    ranked = largest(totals, measure, name, k)
    return ranked.select(name, measure, F.col("rank").cast("int").alias("rank"))


def top_vendors_by_sales(rows: DataFrame, k: int = 10) -> DataFrame:
    return top_by_total(rows, "VendorName", "TotalSalesDollars", k)


def top_brands_by_sales(rows: DataFrame, k: int = 10) -> DataFrame:
    return top_by_total(rows, "Description", "TotalSalesDollars", k)


def top_vendors_by_profit(rows: DataFrame, k: int = 10) -> DataFrame:
    return top_by_total(rows, "VendorName", "GrossProfit", k)


def vendor_contribution(rows: DataFrame) -> DataFrame:
    """Every vendor's purchases, profit, mean sales and percent of all purchases."""
    vendors = (_named(rows, "VendorName").groupBy("VendorName")
               .agg(F.sum("TotalPurchasedDollars").cast(WIDE_CENTS).alias("TotalPurchasedDollars"),
                    F.sum("GrossProfit").cast(WIDE_CENTS).alias("GrossProfit"),
                    exact_mean("TotalSalesDollars").alias("MeanSalesDollars")))
    return share_of_total(vendors, "TotalPurchasedDollars", "PurchaseContribution")


def purchase_pareto(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top vendors by share of purchases with running share and money labels."""
    top = largest(vendor_contribution(rows), "PurchaseContribution", "VendorName", k)
    with_running = running_total(top, "PurchaseContribution", "rank", "CumulativeContribution")
    return with_running.select(
        "VendorName", F.col("rank").cast("int").alias("rank"), "TotalPurchasedDollars",
        "GrossProfit", "MeanSalesDollars", "PurchaseContribution", "CumulativeContribution",
        compact_amount("TotalPurchasedDollars").alias("TotalPurchasedDollars_label"),
        compact_amount("GrossProfit").alias("GrossProfit_label"),
        compact_amount("MeanSalesDollars").alias("MeanSalesDollars_label"))


def procurement_dependency(rows: DataFrame, k: int = 10) -> DataFrame:
    """Two rows: the summed share of the top k vendors, and the rest."""
    vendors = vendor_contribution(rows)
    top_share = largest(vendors, "PurchaseContribution", "VendorName", k).agg(
        F.sum("PurchaseContribution").alias("_top"))
    counted = attach_stats(top_share, vendors.agg(F.count(F.lit(1)).alias("_vendors")))
    others = F.when(F.col("_vendors") <= k, F.lit(0.0)).otherwise(100.0 - F.col("_top"))
    parts = F.array(
        F.struct(F.lit("top").alias("vendor_group"), F.col("_top").alias("PurchaseContribution")),
        F.struct(F.lit("others").alias("vendor_group"), others.alias("PurchaseContribution")))
    return counted.select(F.explode(parts).alias("_p")).select("_p.*")


def with_order_size(rows: DataFrame) -> DataFrame:
    """Unit purchase price and the purchased-quantity tercile of each row."""
    priced = rows.withColumn("UnitPurchasePrice",
                             safe_ratio("TotalPurchasedDollars", "TotalPurchasedQuantity"))
    return quantile_buckets(priced, "TotalPurchasedQuantity", ORDER_SIZES, "OrderSize", "ordinal")


def bulk_price_effect(rows: DataFrame) -> DataFrame:
    """Mean unit purchase price for small, medium and large purchased quantities."""
    return (with_order_size(rows).where(F.col("OrderSize").isNotNull())
            .groupBy("OrderSize", "ordinal")
            .agg(F.count(F.lit(1)).alias("rows"), exact_mean("UnitPurchasePrice").alias("UnitPurchasePrice"))
            .select("OrderSize", F.col("ordinal").cast("int").alias("ordinal"), "rows",
                    "UnitPurchasePrice"))


def unit_price_box_by_order_size(rows: DataFrame) -> DataFrame:
    """Box figures of unit price per order size.  The sized rows are stored once, so
    the quartile passes do not each recompute the tercile edges."""
    sized = with_order_size(rows).where(F.col("OrderSize").isNotNull())
    prices = materialize(sized.select("OrderSize", F.col("UnitPurchasePrice").alias("value")))
    return box_stats(prices, ["OrderSize"])


def slow_moving_vendors(rows: DataFrame, k: int = 10) -> DataFrame:
    """Vendors with the lowest mean turnover over their products turning under 1."""
    slow = _named(rows, "VendorName").where(F.col("StockTurnOver") < 1)
    means = slow.groupBy("VendorName").agg(exact_mean("StockTurnOver").alias("StockTurnOver"))
    return smallest(means, "StockTurnOver", "VendorName", k).select(
        "VendorName", "StockTurnOver", F.col("rank").cast("int").alias("rank"))


def unsold_value() -> Column:
    """Purchase money in stock bought but not sold; oversold rows are negative."""
    bought = F.col("TotalPurchasedQuantity").cast("double")
    sold = F.col("TotalSalesQuantity").cast("double")
    return F.try_divide((bought - sold) * F.col("TotalPurchasedDollars").cast("double"), bought)


def unsold_capital_by_vendor(rows: DataFrame, k: int = 10) -> DataFrame:
    per_vendor = (_named(rows, "VendorName").groupBy("VendorName")
                  .agg(exact_total(unsold_value()).alias("UnsoldValue")))
    return largest(per_vendor, "UnsoldValue", "VendorName", k).select(
        "VendorName", "UnsoldValue", compact_amount("UnsoldValue").alias("UnsoldValue_label"),
        F.col("rank").cast("int").alias("rank"))


def unsold_capital_total(rows: DataFrame) -> DataFrame:
    return rows.agg(exact_total(unsold_value()).alias("UnsoldValue"))


def sales_cohorts(rows: DataFrame, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Rows labelled 'top' (sales at or above the high quantile) and 'low' (at or
    below the low quantile); a row in both appears once under each label."""
    cuts = quantile_row(rows, "TotalSalesDollars", [low, high], ["_low_cut", "_high_cut"])
    sales = F.col("TotalSalesDollars").cast("double")
    labels = F.array_compact(F.array(F.when(sales >= F.col("_high_cut"), F.lit("top")),
                                      F.when(sales <= F.col("_low_cut"), F.lit("low"))))
    return (attach_stats(rows, cuts).select("*", F.explode(labels).alias("cohort"))
            .drop("_low_cut", "_high_cut"))


def margin_intervals(rows: DataFrame, confidence: float = 0.95) -> DataFrame:
    return mean_confidence_interval(sales_cohorts(rows), "ProfitMargin", "cohort",
                                    COHORTS, confidence)


def margin_difference_test(rows: DataFrame, alpha: float = 0.05) -> DataFrame:
    test = welch_t_test(sales_cohorts(rows), "ProfitMargin", "cohort", "top", "low", alpha)
    return test.select(F.col("n_a").alias("n_top"), F.col("n_b").alias("n_low"),
                       F.col("mean_a").alias("mean_top"), F.col("mean_b").alias("mean_low"),
                       "t_stat", "df", "p_value", "significant")


def margin_histogram_by_cohort(rows: DataFrame, bins: int = 30) -> DataFrame:
    margins = materialize(sales_cohorts(rows).select("cohort", F.col("ProfitMargin").alias("value")))
    return histogram(margins, ["cohort"], bins)


def margin_density_by_cohort(rows: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of profit margin within the top and low sales cohorts."""
    margins = materialize(sales_cohorts(rows).select("cohort", F.col("ProfitMargin").alias("value")))
    return density_curve(margins, ["cohort"], points)


def dashboard_totals(summary: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Headline totals over the whole summary; freight from the invoices themselves."""
    totals = summary.agg(
        F.sum("TotalPurchasedDollars").cast(WIDE_CENTS).alias("total_purchases"),
        F.sum("TotalSalesDollars").cast(WIDE_CENTS).alias("total_sales"),
        F.sum("GrossProfit").cast(WIDE_CENTS).alias("gross_profit"))
    freight = vendor_invoice.agg(F.sum("Freight").cast(WIDE_MONEY).alias("total_freight"))
    return attach_stats(totals, freight).select(
        "total_purchases", "total_sales", "gross_profit",
        safe_ratio("gross_profit", "total_sales").alias("margin"), "total_freight")

