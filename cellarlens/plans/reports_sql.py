"""DuckDB SQL stating the expected result of the business questions, used by tests."""

from __future__ import annotations

from cellarlens.plans.summary_sql import SUMMARY_CTES


def _label(x: str) -> str:
    v = f"CAST({x} AS DOUBLE)"
    return (f"CASE WHEN {v} IS NULL THEN NULL "
            f"WHEN {v} >= 1000000 THEN printf('%.2f', round_even({v} / 1000000.0 * 100, 0) / 100) || 'M' "
            f"WHEN {v} >= 1000 THEN printf('%.2f', round_even({v} / 1000.0 * 100, 0) / 100) || 'k' "
            f"ELSE printf('%.2f', round_even({v} * 100, 0) / 100) END")


def _top_by_total(name: str, measure: str, k: int = 10) -> str:
    return f"""WITH {SUMMARY_CTES}, totals AS (
    SELECT {name}, CAST(sum({measure}) AS DECIMAL(28,2)) AS {measure}
    FROM rows WHERE {name} IS NOT NULL GROUP BY {name})
SELECT {name}, {measure},
       CAST(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {name}) AS INTEGER) AS rank
FROM totals QUALIFY rank <= {k}"""


TOP_VENDORS_BY_SALES = _top_by_total("VendorName", "TotalSalesDollars")
TOP_BRANDS_BY_SALES = _top_by_total("Description", "TotalSalesDollars")
TOP_VENDORS_BY_PROFIT = _top_by_total("VendorName", "GrossProfit")

_BRANDS = """brands AS (
    SELECT Description, CAST(sum(TotalSalesDollars) AS DECIMAL(28,2)) AS TotalSalesDollars,
           avg(ProfitMargin) AS ProfitMargin
    FROM rows WHERE Description IS NOT NULL GROUP BY Description)"""

BRAND_PERFORMANCE = f"WITH {SUMMARY_CTES}, {_BRANDS} SELECT * FROM brands"

PROMOTION_CANDIDATES = f"""WITH {SUMMARY_CTES}, {_BRANDS}, t AS (
    SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.15) AS sales_threshold,
           quantile_cont(ProfitMargin, 0.85) AS margin_threshold FROM brands)
SELECT Description, TotalSalesDollars, ProfitMargin, sales_threshold, margin_threshold
FROM brands, t
WHERE CAST(TotalSalesDollars AS DOUBLE) <= sales_threshold AND ProfitMargin >= margin_threshold"""

_CONTRIB = """vendors AS (
    SELECT VendorName,
           CAST(sum(TotalPurchasedDollars) AS DECIMAL(28,2)) AS TotalPurchasedDollars,
           CAST(sum(GrossProfit) AS DECIMAL(28,2)) AS GrossProfit,
           avg(CAST(TotalSalesDollars AS DOUBLE)) AS MeanSalesDollars
    FROM rows WHERE VendorName IS NOT NULL GROUP BY VendorName
), contrib AS (
    SELECT *, 100 * (CAST(TotalPurchasedDollars AS DOUBLE)
                     / (SELECT CAST(sum(TotalPurchasedDollars) AS DOUBLE) FROM vendors)) AS PurchaseContribution
    FROM vendors
), top AS (
    SELECT *, row_number() OVER (ORDER BY PurchaseContribution DESC NULLS LAST, VendorName) AS rank
    FROM contrib QUALIFY rank <= 10)"""

VENDOR_CONTRIBUTION = f"WITH {SUMMARY_CTES}, {_CONTRIB} SELECT * FROM contrib"

PURCHASE_PARETO = f"""WITH {SUMMARY_CTES}, {_CONTRIB}
SELECT VendorName, CAST(rank AS INTEGER) AS rank, TotalPurchasedDollars, GrossProfit, MeanSalesDollars,
       PurchaseContribution,
       sum(PurchaseContribution) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS CumulativeContribution,
       {_label('TotalPurchasedDollars')} AS TotalPurchasedDollars_label,
       {_label('GrossProfit')} AS GrossProfit_label,
       {_label('MeanSalesDollars')} AS MeanSalesDollars_label
FROM top"""

PROCUREMENT_DEPENDENCY = f"""WITH {SUMMARY_CTES}, {_CONTRIB},
t AS (SELECT sum(PurchaseContribution) AS s FROM top), n AS (SELECT count(*) AS c FROM contrib)
SELECT 'top' AS vendor_group, s AS PurchaseContribution FROM t
UNION ALL
SELECT 'others', CASE WHEN c <= 10 THEN 0.0 ELSE 100.0 - s END FROM t, n"""

_SIZED = """edges AS (
    SELECT round(quantile_cont(CAST(TotalPurchasedQuantity AS DOUBLE), 0.3333333333333333), 9) AS e1,
           round(quantile_cont(CAST(TotalPurchasedQuantity AS DOUBLE), 0.6666666666666666), 9) AS e2
    FROM rows
), sized AS (
    SELECT CASE WHEN TotalPurchasedQuantity IS NULL THEN NULL
                WHEN TotalPurchasedQuantity <= e1 THEN 'Small'
                WHEN TotalPurchasedQuantity <= e2 THEN 'Medium' ELSE 'Large' END AS OrderSize,
           CASE WHEN TotalPurchasedQuantity = 0 THEN NULL
                ELSE CAST(TotalPurchasedDollars AS DOUBLE) / CAST(TotalPurchasedQuantity AS DOUBLE) END
               AS UnitPurchasePrice
    FROM rows, edges)"""

BULK_PRICE_EFFECT = f"""WITH {SUMMARY_CTES}, {_SIZED}
SELECT OrderSize,
       CAST(CASE OrderSize WHEN 'Small' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS INTEGER) AS ordinal,
       count(*) AS rows, avg(UnitPurchasePrice) AS UnitPurchasePrice
FROM sized WHERE OrderSize IS NOT NULL GROUP BY OrderSize"""

UNIT_PRICE_BOX_BY_ORDER_SIZE = f"""WITH {SUMMARY_CTES}, {_SIZED},
present AS (SELECT OrderSize, UnitPurchasePrice AS value FROM sized
            WHERE OrderSize IS NOT NULL AND UnitPurchasePrice IS NOT NULL),
q AS (SELECT OrderSize, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM present GROUP BY OrderSize),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.OrderSize, q1, median, q3, iqr,
       min(value) FILTER (WHERE value >= lf) AS lower_whisker,
       max(value) FILTER (WHERE value <= uf) AS upper_whisker,
       count(*) FILTER (WHERE value < lf OR value > uf) AS outliers
FROM f JOIN present p ON p.OrderSize = f.OrderSize
GROUP BY f.OrderSize, q1, median, q3, iqr"""

SLOW_MOVING_VENDORS = f"""WITH {SUMMARY_CTES}
SELECT VendorName, avg(StockTurnOver) AS StockTurnOver,
       CAST(row_number() OVER (ORDER BY avg(StockTurnOver) ASC NULLS LAST, VendorName) AS INTEGER) AS rank
FROM rows WHERE VendorName IS NOT NULL AND StockTurnOver < 1
GROUP BY VendorName QUALIFY rank <= 10"""

_UNSOLD = """CASE WHEN TotalPurchasedQuantity = 0 THEN NULL
     ELSE (CAST(TotalPurchasedQuantity AS DOUBLE) - CAST(TotalSalesQuantity AS DOUBLE))
          * CAST(TotalPurchasedDollars AS DOUBLE) / CAST(TotalPurchasedQuantity AS DOUBLE) END"""

UNSOLD_CAPITAL_BY_VENDOR = f"""WITH {SUMMARY_CTES}, v AS (
    SELECT VendorName, sum({_UNSOLD}) AS UnsoldValue FROM rows
    WHERE VendorName IS NOT NULL GROUP BY VendorName)
SELECT VendorName, UnsoldValue, {_label('UnsoldValue')} AS UnsoldValue_label,
       CAST(row_number() OVER (ORDER BY UnsoldValue DESC NULLS LAST, VendorName) AS INTEGER) AS rank
FROM v QUALIFY rank <= 10"""

UNSOLD_CAPITAL_TOTAL = f"WITH {SUMMARY_CTES} SELECT sum({_UNSOLD}) AS UnsoldValue FROM rows"

DASHBOARD_TOTALS = f"""WITH {SUMMARY_CTES}
SELECT CAST(sum(TotalPurchasedDollars) AS DECIMAL(28,2)) AS total_purchases,
       CAST(sum(TotalSalesDollars) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(GrossProfit) AS DECIMAL(28,2)) AS gross_profit,
       CASE WHEN sum(TotalSalesDollars) = 0 THEN NULL
            ELSE CAST(CAST(sum(GrossProfit) AS DECIMAL(28,2)) AS DOUBLE)
                 / CAST(CAST(sum(TotalSalesDollars) AS DECIMAL(28,2)) AS DOUBLE) END AS margin,
       (SELECT CAST(sum(Freight) AS DECIMAL(28,4)) FROM vendor_invoice) AS total_freight
FROM summary"""

_COHORTS = """cuts AS (
    SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.25) AS low_cut,
           quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.75) AS high_cut FROM rows
), cohorts AS (
    SELECT 'top' AS cohort, ProfitMargin FROM rows, cuts WHERE CAST(TotalSalesDollars AS DOUBLE) >= high_cut
    UNION ALL
    SELECT 'low' AS cohort, ProfitMargin FROM rows, cuts WHERE CAST(TotalSalesDollars AS DOUBLE) <= low_cut)"""

MARGIN_HISTOGRAM_BY_COHORT = f"""WITH {SUMMARY_CTES}, {_COHORTS},
present AS (SELECT cohort, ProfitMargin AS value FROM cohorts WHERE ProfitMargin IS NOT NULL),
r AS (SELECT cohort,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM present GROUP BY cohort),
g AS (SELECT r.cohort, b.bin, lo + (b.bin - 1) * ((hi - lo) / 30) AS lower,
             lo + b.bin * ((hi - lo) / 30) AS upper FROM r, range(1, 31) b(bin))
SELECT g.cohort, CAST(g.bin AS INTEGER) AS bin, g.lower, g.upper, count(p.value) AS rows
FROM g LEFT JOIN present p ON p.cohort = g.cohort AND p.value >= g.lower
     AND (p.value < g.upper OR g.bin = 30)
GROUP BY g.cohort, g.bin, g.lower, g.upper"""

MARGIN_DENSITY_BY_COHORT = f"""WITH {SUMMARY_CTES}, {_COHORTS},
present AS (SELECT cohort, ProfitMargin AS value FROM cohorts WHERE ProfitMargin IS NOT NULL),
s AS (SELECT cohort, count(value) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx
      FROM present GROUP BY cohort),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT h.*, p.point, mn + p.point * ((mx - mn) / 199) AS x FROM h, range(0, 200) p(point))
SELECT g.cohort, CAST(g.point AS INTEGER) AS point, g.x,
       CASE WHEN g.n >= 2 AND g.h > 0
            THEN sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h)))
                 / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM g JOIN present v ON v.cohort = g.cohort
GROUP BY g.cohort, g.point, g.x, g.n, g.h"""

# Welch's test.  The two-sided p-value is 2 * G * I with
# G = Gamma((df + 1) / 2) / (Gamma(df / 2) * sqrt(pi)) and I the integral of
# cos(u)^(df - 1) from atan(|t| / sqrt(df)) to pi / 2 (the tail, so small p-values
# keep their digits), by Simpson's rule on 20,000 steps.
MARGIN_DIFFERENCE_TEST = f"""WITH {SUMMARY_CTES}, {_COHORTS},
m AS (
    SELECT count(ProfitMargin) FILTER (WHERE cohort = 'top') AS n_top,
           count(ProfitMargin) FILTER (WHERE cohort = 'low') AS n_low,
           avg(ProfitMargin) FILTER (WHERE cohort = 'top') AS mean_top,
           avg(ProfitMargin) FILTER (WHERE cohort = 'low') AS mean_low,
           var_samp(ProfitMargin) FILTER (WHERE cohort = 'top') AS v_top,
           var_samp(ProfitMargin) FILTER (WHERE cohort = 'low') AS v_low
    FROM cohorts
), w AS (
    SELECT *, v_top / n_top AS q_top, v_low / n_low AS q_low,
           n_top >= 2 AND n_low >= 2 AND NOT (v_top = 0 AND v_low = 0) AS valid FROM m
), t AS (
    SELECT *, CASE WHEN valid THEN (mean_top - mean_low) / sqrt(q_top + q_low) END AS t_stat,
           CASE WHEN valid THEN (q_top + q_low) * (q_top + q_low)
                / (q_top * q_top / (n_top - 1) + q_low * q_low / (n_low - 1)) END AS df
    FROM w
), grid AS (
    SELECT t.*, g.k, atan(abs(t_stat) / sqrt(df)) AS theta,
           (pi() / 2 - atan(abs(t_stat) / sqrt(df))) / 20000 AS h
    FROM t, range(0, 20001) g(k)
), simpson AS (
    SELECT n_top, n_low, mean_top, mean_low, t_stat, df,
           sum(h / 3 * CASE WHEN k = 0 OR k = 20000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
               * pow(greatest(cos(theta + k * h), 0), df - 1)) AS integral
    FROM grid GROUP BY n_top, n_low, mean_top, mean_low, t_stat, df
)
SELECT n_top, n_low, mean_top, mean_low, t_stat, df, p_value, p_value < 0.05 AS significant
FROM (SELECT *, CASE WHEN t_stat IS NULL THEN NULL
                     ELSE 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * integral END
                    AS p_value
      FROM simpson)"""

# Confidence intervals.  The critical value t solves 2 * G * I(theta) = 1 - confidence
# with I(theta) the integral of cos(u)^(df - 1) from theta to pi / 2 and
# t = sqrt(df) * tan(theta); theta is found by 60 bisection steps, each integral by
# Simpson's rule on 4,000 steps.
MARGIN_INTERVALS = f"""WITH RECURSIVE {SUMMARY_CTES}, {_COHORTS},
labels AS (SELECT 'top' AS cohort UNION ALL SELECT 'low'),
stats AS (
    SELECT l.cohort, count(c.ProfitMargin) AS n, avg(c.ProfitMargin) AS mean,
           CASE WHEN count(c.ProfitMargin) >= 2 THEN stddev_samp(c.ProfitMargin) END AS stddev
    FROM labels l LEFT JOIN cohorts c ON c.cohort = l.cohort GROUP BY l.cohort
), bisect(cohort, df, lo, hi, step) AS (
    SELECT cohort, CAST(n - 1 AS DOUBLE), CAST(0 AS DOUBLE), pi() / 2, 0 FROM stats WHERE n >= 2
    UNION ALL
    SELECT cohort, df, CASE WHEN tail > 0.05 THEN mid ELSE lo END,
           CASE WHEN tail > 0.05 THEN hi ELSE mid END, step + 1
    FROM (
        SELECT b.*, (b.lo + b.hi) / 2 AS mid,
               (SELECT 2 * exp(lgamma((b.df + 1) / 2) - lgamma(b.df / 2)) / sqrt(pi())
                       * sum((pi() / 2 - (b.lo + b.hi) / 2) / 4000 / 3
                             * CASE WHEN k = 0 OR k = 4000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                             * pow(greatest(cos((b.lo + b.hi) / 2
                                   + k * (pi() / 2 - (b.lo + b.hi) / 2) / 4000), 0), b.df - 1))
                FROM range(0, 4001) g(k)) AS tail
        FROM bisect b WHERE b.step < 60)
), critical AS (
    SELECT cohort, sqrt(df) * tan((lo + hi) / 2) AS t FROM bisect WHERE step = 60
)
SELECT s.cohort, s.n, s.mean, s.stddev,
       s.mean - c.t * s.stddev / sqrt(s.n) AS lower, s.mean + c.t * s.stddev / sqrt(s.n) AS upper
FROM stats s LEFT JOIN critical c ON c.cohort = s.cohort"""
