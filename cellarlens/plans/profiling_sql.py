"""DuckDB SQL stating the expected result of the summary profiles, used by tests."""

from __future__ import annotations

from cellarlens.plans.summary_sql import PROFITABLE, RAW_SUMMARY, SUMMARY_CTES
from cellarlens.schemas import NUMERIC_SUMMARY_COLUMNS

_COLS = ", ".join(NUMERIC_SUMMARY_COLUMNS)
_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_SUMMARY_COLUMNS)

_LONG = f"""subsets AS (
    SELECT 'all' AS subset, * FROM summary
    UNION ALL SELECT 'profitable' AS subset, * FROM summary WHERE {PROFITABLE}
), typed AS (SELECT subset, {_AS_DOUBLE} FROM subsets
), long AS (
    SELECT * FROM typed UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_COLS}))
), present AS (SELECT * FROM long WHERE value IS NOT NULL)"""

SUMMARY_DESCRIBE = f"""WITH {SUMMARY_CTES}, {_LONG}
SELECT subset, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY subset, column_name"""

SUMMARY_HISTOGRAMS = f"""WITH {SUMMARY_CTES}, {_LONG},
r AS (SELECT subset, column_name,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM present GROUP BY subset, column_name),
g AS (SELECT r.subset, r.column_name, b.bin, lo + (b.bin - 1) * ((hi - lo) / 30) AS lower,
             lo + b.bin * ((hi - lo) / 30) AS upper FROM r, range(1, 31) b(bin))
SELECT g.subset, g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lower, g.upper, count(p.value) AS rows
FROM g LEFT JOIN present p ON p.subset = g.subset AND p.column_name = g.column_name
     AND p.value >= g.lower AND (p.value < g.upper OR g.bin = 30)
GROUP BY g.subset, g.column_name, g.bin, g.lower, g.upper"""

DENSITY_CURVES = f"""WITH {SUMMARY_CTES}, {_LONG},
s AS (SELECT subset, column_name, count(value) AS n, stddev_samp(value) AS sd,
             min(value) AS mn, max(value) AS mx FROM present GROUP BY subset, column_name),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT h.*, p.point, mn + p.point * ((mx - mn) / 199) AS x FROM h, range(0, 200) p(point))
SELECT g.subset, g.column_name, CAST(g.point AS INTEGER) AS point, g.x,
       CASE WHEN g.n >= 2 AND g.h > 0
            THEN sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h)))
                 / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM g JOIN present v ON v.subset = g.subset AND v.column_name = g.column_name
GROUP BY g.subset, g.column_name, g.point, g.x, g.n, g.h"""

BOX_STATS = f"""WITH {SUMMARY_CTES}, {_LONG},
q AS (SELECT subset, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM present GROUP BY subset, column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.subset, f.column_name, q1, median, q3, iqr,
       min(value) FILTER (WHERE value >= lf) AS lower_whisker,
       max(value) FILTER (WHERE value <= uf) AS upper_whisker,
       count(*) FILTER (WHERE value < lf OR value > uf) AS outliers
FROM f JOIN present p ON p.subset = f.subset AND p.column_name = f.column_name
GROUP BY f.subset, f.column_name, q1, median, q3, iqr"""

TOP_VALUE_COUNTS = f"""WITH {SUMMARY_CTES}, subsets AS (
    SELECT 'all' AS subset, * FROM summary
    UNION ALL SELECT 'profitable' AS subset, * FROM summary WHERE {PROFITABLE}
), texts AS (SELECT subset, VendorName, Description FROM subsets
), long AS (
    SELECT * FROM texts UNPIVOT (value FOR column_name IN (VendorName, Description))
)
SELECT subset, column_name, value, count(*) AS rows,
       CAST(row_number() OVER (PARTITION BY subset, column_name ORDER BY count(*) DESC, value) AS INTEGER)
           AS rank
FROM long WHERE value IS NOT NULL GROUP BY subset, column_name, value QUALIFY rank <= 10"""

CORRELATION_MATRIX = f"""WITH {SUMMARY_CTES}, numbered AS (
    SELECT row_number() OVER () AS rid, * FROM summary
), subsets AS (
    SELECT 'all' AS subset, * FROM numbered
    UNION ALL SELECT 'profitable' AS subset, * FROM numbered WHERE {PROFITABLE}
), typed AS (SELECT subset, rid, {_AS_DOUBLE} FROM subsets
), long AS (
    SELECT * FROM typed UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_COLS}))
), pairs AS (
    SELECT a.subset, a.column_name AS x, b.column_name AS y, a.value AS xv, b.value AS yv
    FROM long a JOIN long b ON a.subset = b.subset AND a.rid = b.rid
)
SELECT subset, x, y,
       CASE WHEN x = y THEN CASE WHEN count(xv) >= 2 AND var_samp(xv) > 0 THEN 1.0 END
            WHEN regr_sxx(yv, xv) * regr_syy(yv, xv) = 0 THEN NULL
            ELSE regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) END AS r
FROM pairs GROUP BY subset, x, y"""

SIGN_AUDIT = f"""WITH {SUMMARY_CTES}, typed AS (SELECT {_AS_DOUBLE} FROM summary
), long AS (
    SELECT * FROM typed UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_COLS}))
)
SELECT column_name, count(*) FILTER (WHERE value < 0) AS negatives,
       count(*) FILTER (WHERE value = 0) AS zeros, count(*) FILTER (WHERE value IS NULL) AS nulls,
       min(value) AS min, max(value) AS max
FROM long GROUP BY column_name"""

_RAW_COLS = ("VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice", "ActualPrice",
             "Volume", "TotalPurchasedQuantity", "TotalPurchasedDollars", "TotalSalesQuantity",
             "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax", "FreightCost")

SUMMARY_NULL_COUNTS = f"WITH raw AS ({RAW_SUMMARY})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM raw"
    for c in _RAW_COLS)
