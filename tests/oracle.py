"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("purchases", "purchase_prices", "store_sales", "vendor_invoice",
          "begin_inventory", "end_inventory", "inbound_csv")


def duckdb_rows(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (bool,)):
        return value
    if isinstance(value, (int, float, decimal.Decimal)) and not isinstance(value, bool):
        number = float(value)
        if number == 0:
            return 0.0
        magnitude = math.floor(math.log10(abs(number)))
        return round(number, max(digits - 1 - magnitude, 0))
    if isinstance(value, (pd.Timestamp, datetime.datetime, datetime.date)):
        return str(pd.Timestamp(value))
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def normalise(frame: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in row)
            for row in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, sql: str, base_dir: str, digits: int = 9) -> None:
    """Row multiset, column names and values equal to the DuckDB result."""
    got = spark_df.toPandas()
    want = duckdb_rows(sql, base_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalise(got, digits), normalise(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    mismatches = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mismatches, mismatches[:3]
