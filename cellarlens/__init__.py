"""cellarlens: procurement and sales analytics on Apache Spark.

Purchases, list prices, store sales and vendor freight are combined into one
vendor-by-product summary with profit, margin and turnover measures; reports,
profiles, audits, loaders and streaming jobs are built on top of it.  Every
operator is a DataFrame (or Structured Streaming) plan made of Spark built-ins.
"""

__version__ = "0.1.0"
