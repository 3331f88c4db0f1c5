"""The CSV line loader against a plain-Python parse of the same lines."""

from __future__ import annotations

import csv
import datetime
import os
import re
from decimal import Decimal, InvalidOperation

import pandas as pd

from cellarlens.sources.csv_lines import file_row_counts, parse_purchase_lines
from cellarlens.sources.tables import read_table

TYPES = {"VendorNumber": "int", "VendorName": "str", "Brand": "int", "Description": "str",
         "PurchasePrice": "dec", "Quantity": "int", "Dollars": "dec", "PONumber": "int",
         "PurchaseDate": "date", "Classification": "int"}
WHITESPACE = "".join(chr(c) for c in range(0x110000)
                     if chr(c).isspace() or c in (0x85,) or 0x1C <= c <= 0x1F)


def clean(field):
    text = field.strip(WHITESPACE)
    return None if text in ("", "NA", "N/A", "NULL") else text


def typed(text, kind):
    if text is None or kind == "str":
        return text, True
    if kind == "int":
        ok = re.fullmatch(r"[+-]?[0-9]+", text) is not None and abs(int(text)) < 2 ** 63
        return (int(text) if ok else None), ok
    if kind == "dec":
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) is None:
            return None, False
        try:
            return Decimal(text).quantize(Decimal("0.0001")), True
        except InvalidOperation:
            return None, False
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) is None:
        return None, False
    try:
        return datetime.date.fromisoformat(text), True
    except ValueError:
        return None, False


def brute_force(lines: pd.DataFrame):
    good, bad, counts = [], [], {}
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        header = [h.strip(WHITESPACE) for h in next(csv.reader([group.iloc[0].line]))]
        counts[name] = 0
        for row in group.iloc[1:].itertuples():
            if row.line.strip(WHITESPACE) == "":
                continue
            counts[name] += 1
            fields = next(csv.reader([row.line], doublequote=True))
            values, ok = {}, len(fields) == len(header)
            for column, kind in TYPES.items():
                raw = clean(fields[header.index(column)]) if column in header and \
                    header.index(column) < len(fields) else None
                values[column], fine = typed(raw, kind)
                ok = ok and fine
            (good if ok else bad).append((name, row.line_no, *values.values()) if ok
                                         else (name, row.line_no))
    return sorted(good), sorted(bad), counts


def test_loader_matches_python_csv(spark, odd):
    lines = read_table(spark, odd, "inbound_csv")
    want_good, want_bad, want_counts = brute_force(lines.toPandas())
    parsed = parse_purchase_lines(lines)
    got_good = sorted(tuple(r) for r in parsed.where("not bad").select(
        "file_name", "line_no", *TYPES).collect())
    got_bad = sorted((r.file_name, r.line_no) for r in parsed.where("bad").collect())
    assert got_bad == want_bad
    assert got_good == want_good
    assert {r.file_name: r.rows for r in file_row_counts(lines).collect()} == want_counts


def test_data_root_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
