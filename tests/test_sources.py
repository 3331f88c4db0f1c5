"""CSV readers, folder counts, manifest loads and catalog helpers on files the test writes."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

from pyspark.sql import types as T

from cellarlens.sources.catalog import catalog_row_counts, fill_all, numeric_columns, store_table
from cellarlens.sources.csv_files import csv_file_counts, manifest_ingest, read_csv
from cellarlens.sources.csv_lines import load_purchase_lines, read_landed_lines


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


def test_read_csv_quotes_and_null_tokens(spark, scratch_dir):
    # Made-up CSV for the test: a quoted field with commas and doubled quotes, a NULL token.
    write(scratch_dir, "a.csv", 'name,qty\n"x ""y"", z",NA\nplain, 3 \n')
    schema = T.StructType([T.StructField("qty", T.LongType()), T.StructField("name", T.StringType())])
    rows = read_csv(spark, f"{scratch_dir}/a.csv", schema).collect()
    assert [(r.name, r.qty) for r in rows] == [('x "y", z', None), ("plain", 3)]


def test_read_csv_binds_each_files_own_header(spark, scratch_dir):
    # Made-up price lists with two column orders, a missing column and missing-value tokens.
    write(scratch_dir, "a.csv", "P,V,D\n1,100,2024-01-02\nN/A,101,NULL\n")
    write(scratch_dir, "b.csv", "V,P\n200,2\n201,9999999999\n")
    found = read_csv(spark, f"{scratch_dir}/*.csv")
    assert dict(found.dtypes) == {"P": "bigint", "V": "int", "D": "date"}
    assert sorted((r.V, r.P) for r in found.collect()) == [(100, 1), (101, None), (200, 2), (201, 9999999999)]


def test_csv_file_counts_include_empty_files(spark, scratch_dir):
    # Made-up files for the test: data with a blank line, a header only, a non-CSV file.
    write(scratch_dir, "two.csv", "a,b\n1,2\n\n3,4\n")
    write(scratch_dir, "header.csv", "a,b\n")
    write(scratch_dir, "ignored.txt", "a\n1\n")
    got = {r.file_name: r.rows for r in csv_file_counts(spark, scratch_dir).collect()}
    assert got == {"two.csv": 2, "header.csv": 0}


def test_manifest_ingest_counts_rows(spark, scratch_dir):
    # A made-up two-row price list for the test.
    write(f"{scratch_dir}/in", "p.csv", "Brand,Price\n1,2.50\n2,N/A\n")
    loaded = manifest_ingest(spark, {"purchase_prices": f"{scratch_dir}/in/p.csv"},
                             f"{scratch_dir}/out")
    assert [(t.table, t.rows) for t in loaded] == [("purchase_prices", 2)]
    back = spark.read.parquet(loaded[0].location).orderBy("Brand").collect()
    assert back[1].Price is None


def test_landed_lines_load_with_report(spark, scratch_dir):
    # Made-up purchase drop: one good line, one with a bad date, one blank line.
    write(f"{scratch_dir}/landing", "p_1.csv",
          "VendorNumber,Brand,PurchasePrice,Quantity,PurchaseDate\n"
          "1,10,5.00,2,2024-01-02\n1,10,5.00,2,31/12/2024\n\n")
    report = load_purchase_lines(read_landed_lines(spark, f"{scratch_dir}/landing"),
                                 f"{scratch_dir}/purchases", f"{scratch_dir}/quarantine",
                                 f"{scratch_dir}/report")
    per_file = spark.read.parquet(f"{scratch_dir}/report").collect()[0]
    assert (per_file.rows, per_file.rows_loaded, per_file.lines_quarantined) == (2, 1, 1)
    good = spark.read.parquet(report.table).collect()[0]
    assert good.PurchasePrice == D("5.0000") and good.line_no == 2


def test_catalog_helpers(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "id bigint, s string, x double")
    store_table(df, "catalog_probe")
    counts = {r.table_name: r.rows for r in catalog_row_counts(spark).collect()}
    assert counts["catalog_probe"] == 2
    assert numeric_columns(df).columns == ["id", "x"]
    filled = fill_all(df, 1).orderBy("id").collect()
    assert (filled[0].x, filled[1].s) == (1.0, "1")


def test_unreadable_file_fails_the_load(spark, scratch_dir):
    # A made-up file whose header names no purchase column at all.
    write(f"{scratch_dir}/landing", "junk.csv", "foo,bar\n1,2\n")
    lines = read_landed_lines(spark, f"{scratch_dir}/landing")
    with pytest.raises(Exception, match="no known column"):
        load_purchase_lines(lines, f"{scratch_dir}/t", f"{scratch_dir}/q")
