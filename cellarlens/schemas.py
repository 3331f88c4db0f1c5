"""Column names and types of the input tables and of the summary."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
CENTS = T.DecimalType(18, 2)
WIDE_CENTS = T.DecimalType(28, 2)
WIDE_MONEY = T.DecimalType(28, 4)

# The six loaded tables.
INPUT_TABLES = (
    "purchase_prices", "purchases", "vendor_invoice", "store_sales",
    "begin_inventory", "end_inventory",
)

# Columns of the summary that identify a row (the purchase grain).
PURCHASE_GRAIN = ("VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice")

SUMMARY_SCHEMA = T.StructType([
    T.StructField("VendorNumber", T.LongType()),
    T.StructField("VendorName", T.StringType()),
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("PurchasePrice", CENTS),
    T.StructField("ActualPrice", CENTS),
    T.StructField("Volume", T.DoubleType()),
    T.StructField("TotalPurchasedQuantity", T.LongType()),
    T.StructField("TotalPurchasedDollars", CENTS),
    T.StructField("TotalSalesQuantity", T.LongType()),
    T.StructField("TotalSalesDollars", CENTS),
    T.StructField("TotalSalesPrice", CENTS),
    T.StructField("TotalExciseTax", CENTS),
    T.StructField("FreightCost", CENTS),
    T.StructField("GrossProfit", CENTS),
    T.StructField("ProfitMargin", T.DoubleType()),
    T.StructField("StockTurnOver", T.DoubleType()),
    T.StructField("SalesToPurchaseRatio", T.DoubleType()),
])

SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)

# The numeric summary columns that profiling covers, in summary order.
NUMERIC_SUMMARY_COLUMNS = tuple(
    f.name for f in SUMMARY_SCHEMA.fields if isinstance(f.dataType, T.NumericType)
)

# The four sales sums that are NULL for products never sold, before filling.
SALES_SUM_COLUMNS = ("TotalSalesQuantity", "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax")

# Raw purchase lines as they arrive in CSV files: the typed columns a loader binds by
# header name.
CSV_PURCHASE_FIELDS = (
    ("VendorNumber", T.LongType()),
    ("VendorName", T.StringType()),
    ("Brand", T.LongType()),
    ("Description", T.StringType()),
    ("PurchasePrice", MONEY),
    ("Quantity", T.LongType()),
    ("Dollars", MONEY),
    ("PONumber", T.LongType()),
    ("PurchaseDate", T.DateType()),
    ("Classification", T.LongType()),
)

# Raw text lines of landed CSV files.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])
