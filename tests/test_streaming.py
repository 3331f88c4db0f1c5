"""Streaming jobs on small made-up arrivals: restarts, replays and batch equality."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cellarlens.plans.summary import summary_from_tables
from cellarlens.sources.csv_lines import read_landed_lines, typed_purchase_rows
from cellarlens.sources.versions import committed, drop_oldest, read_version, write_version
from cellarlens.streaming.common import parquet_stream
from cellarlens.streaming.invoice_upsert import read_current_invoices, upsert_batch
from cellarlens.streaming.purchase_ingest import ingest_batch, read_ingested, start_purchase_ingest
from cellarlens.streaming.summary_refresh import fact_stream, refresh_batch, start_summary_refresh
from tests.fixture_tables import fixture_tables
from tests.oracle import normalise

# Made-up purchase CSV drops for the test: two header layouts, a quoted name, a bad
# number and a blank line.
FILE_A = ("VendorNumber,VendorName,Brand,Description,PurchasePrice,Quantity,Dollars,PONumber,PurchaseDate\n"
          '1,"Acme, ""Ltd""",10,Gin,5.00,3,15.00,7,2024-01-02\n'
          "1,Acme,10,Gin,5.00,twelve,15.00,7,2024-01-02\n")
FILE_B = ("PONumber,PurchaseDate,VendorNumber,VendorName,Brand,Description,Quantity,PurchasePrice,Dollars,Classification\n"
          "8,2024-02-03,2, Bolt ,20,Port,4,2.50,10.00,2\n\n")
FILE_C = ("VendorNumber,VendorName,Brand,Description,PurchasePrice,Quantity,Dollars,PONumber,PurchaseDate\n"
          "3,Cask,30,Malt,NA,1,40.00,9,2024-03-04\n")


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


def test_ingest_takes_each_file_once_across_restarts(spark, scratch_dir):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/purchases"
    quarantine, checkpoint = f"{scratch_dir}/quarantine", f"{scratch_dir}/checkpoint"
    write(landing, "a.csv", FILE_A)
    write(landing, "b.csv", FILE_B)

    def run():
        start_purchase_ingest(spark, landing, table, quarantine, checkpoint,
                              available_now=True).awaitTermination()
        return read_ingested(spark, table)

    assert run().count() == 2
    write(landing, "c.csv", FILE_C)
    assert run().count() == 3
    rows = run()
    assert rows.count() == 3
    got = {r.file_name: r for r in rows.collect()}
    assert got["a.csv"].VendorName == 'Acme, "Ltd"' and got["b.csv"].VendorName == "Bolt"
    assert got["b.csv"].Classification == 2 and got["c.csv"].PurchasePrice is None
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.file_name, r.reason) for r in bad] == [("a.csv", "bad Quantity: twelve")]


def test_ingest_replay_replaces_its_batch(spark, scratch_dir):
    lines = numbered(spark, "a.csv", FILE_A)
    for _ in range(2):
        ingest_batch(lines, 0, f"{scratch_dir}/t", f"{scratch_dir}/q", f"{scratch_dir}/h")
    assert read_ingested(spark, f"{scratch_dir}/t").count() == 1


def numbered(spark, name, text):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(text.split("\n"))],
                                 "file_name string, line_no bigint, line string")


def test_a_file_spread_over_batches_and_splits_loads_the_same_rows(spark, scratch_dir):
    # Made-up purchases: one file of a few thousand lines, some of them bad or blank
    body = "".join(f"{i},{'' if i % 7 else 'x'},{i % 50},2.50,{'many' if i % 90 == 0 else i % 9},2024-01-0{1 + i % 9}\n"
                   + "\n" * (i % 400 == 0) for i in range(1, 3000))
    text = "VendorNumber,VendorName,Brand,PurchasePrice,Quantity,PurchaseDate\n" + body
    lines = numbered(spark, "long.csv", text).union(numbered(spark, "b.csv", FILE_B))
    expected = sorted(map(tuple, typed_purchase_rows(lines).collect()))
    for batch_id, (first, last) in enumerate([(1, 700), (701, 2000), (2001, 9999), (2001, 9999)]):
        ingest_batch(lines.where(F.col("line_no").between(first, last)), min(batch_id, 2),
                     f"{scratch_dir}/t", f"{scratch_dir}/q", f"{scratch_dir}/h")
    assert sorted(map(tuple, read_ingested(spark, f"{scratch_dir}/t").collect())) == expected

    write(f"{scratch_dir}/landing", "long.csv", text)
    write(f"{scratch_dir}/landing", "b.csv", FILE_B)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        landed = read_landed_lines(spark, f"{scratch_dir}/landing")
        assert sorted(map(tuple, typed_purchase_rows(landed).collect())) == expected
        start_purchase_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/t2", f"{scratch_dir}/q2",
                              f"{scratch_dir}/c2", available_now=True).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, read_ingested(spark, f"{scratch_dir}/t2").collect())) == expected


def test_stream_parse_equals_batch_parse(spark):
    lines = spark.createDataFrame(
        [("b.csv", i + 1, line) for i, line in enumerate(FILE_B.split("\n"))],
        "file_name string, line_no bigint, line string")
    got = typed_purchase_rows(lines).collect()
    assert len(got) == 1 and got[0].Quantity == 4 and got[0].PurchasePrice == D("2.5000")


def test_summary_refresh_equals_rebuild_for_any_split_and_replay(spark, scratch_dir):
    tables = fixture_tables(spark)
    facts = fact_stream(tables["purchases"], tables["store_sales"], tables["vendor_invoice"])
    facts = facts.withColumn("_part", F.abs(F.hash(*facts.columns)) % 3)
    state, summary = f"{scratch_dir}/state", f"{scratch_dir}/summary"
    for batch_id in range(3):
        part = facts.where(F.col("_part") == batch_id).drop("_part")
        refresh_batch(part, batch_id, tables["purchase_prices"], state, summary)
        if batch_id == 1:
            refresh_batch(part, batch_id, tables["purchase_prices"], state, summary)
    want = summary_from_tables(tables).toPandas()
    got = read_version(spark, summary).toPandas()
    assert normalise(got) == normalise(want)


def test_summary_refresh_stream_restart(spark, scratch_dir):
    tables = fixture_tables(spark)
    folders = {n: f"{scratch_dir}/landing/{n}" for n in ("purchases", "store_sales", "vendor_invoice")}
    for name, folder in folders.items():
        tables[name].write.parquet(folder)
    streams = {n: parquet_stream(spark, f, tables[n].schema) for n, f in folders.items()}
    for _ in range(2):
        start_summary_refresh(streams["purchases"], streams["store_sales"], streams["vendor_invoice"],
                              tables["purchase_prices"], f"{scratch_dir}/state",
                              f"{scratch_dir}/summary", f"{scratch_dir}/ckpt",
                              available_now=True).awaitTermination()
    got = read_version(spark, f"{scratch_dir}/summary").toPandas()
    assert normalise(got) == normalise(summary_from_tables(tables).toPandas())


@pytest.mark.parametrize("fold_every", [1, 3, 9])
def test_invoice_upsert_keeps_latest_and_ignores_replays(spark, scratch_dir, fold_every):
    schema = "VendorNumber bigint, PONumber bigint, Freight decimal(18,4), LoadedAt timestamp_ntz"
    first = spark.createDataFrame([
        (1, 7, D("1.00"), "2024-01-01 00:00:00"), (1, 7, D("1.00"), "2024-01-01 00:00:00"),
        (2, 8, D("2.00"), "2024-01-02 00:00:00"), (None, 9, D("9.00"), "2024-01-02 00:00:00"),
    ], "VendorNumber bigint, PONumber bigint, Freight decimal(18,4), LoadedAt string") \
        .withColumn("LoadedAt", F.col("LoadedAt").cast("timestamp_ntz"))
    resent = spark.createDataFrame([(1, 7, D("1.50"), "2024-02-01 00:00:00")],
                                   "VendorNumber bigint, PONumber bigint, Freight decimal(18,4), LoadedAt string") \
        .withColumn("LoadedAt", F.col("LoadedAt").cast("timestamp_ntz"))
    table = f"{scratch_dir}/invoices"
    upsert_batch(first.select(*[c.split()[0] for c in schema.split(", ")]), table, fold_every)
    before = read_current_invoices(spark, table)
    upsert_batch(resent, table, fold_every)
    upsert_batch(resent, table, fold_every)
    upsert_batch(first, table, fold_every)  # an old batch that comes again later
    got = [(r.VendorNumber, r.PONumber, r.Freight) for r in read_current_invoices(spark, table).orderBy("PONumber").collect()]
    assert got == [(1, 7, D("1.5000")), (2, 8, D("2.0000"))]
    assert {r.Freight for r in before.collect()} == {D("1.0000"), D("2.0000")}
    assert len(committed(spark, f"{table}/whole")) == 4 // fold_every


def test_readers_see_whole_versions(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    with pytest.raises(FileNotFoundError):
        read_version(spark, table)
    written = [write_version(spark.range(10), table, 1)]
    before = read_version(spark, table)
    # A write that has not committed has files but no mark
    os.makedirs(f"{table}/version-{2:012d}-1")
    spark.range(3).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .mode("append").parquet(f"{table}/version-{2:012d}-1")
    assert read_version(spark, table).count() == 10
    written += [write_version(spark.range(n), table, 2) for n in (20, 30)]
    assert (before.count(), read_version(spark, table).count()) == (10, 30)
    drop_oldest(spark, written, keep=1)
    assert len(written) == 1 and len(os.listdir(table)) == 2 and read_version(spark, table).count() == 30


def test_summary_refresh_rejects_a_gap_in_batches(spark, scratch_dir):
    tables = fixture_tables(spark)
    facts = fact_stream(tables["purchases"], tables["store_sales"], tables["vendor_invoice"])
    refresh_batch(facts, 0, tables["purchase_prices"], f"{scratch_dir}/s", f"{scratch_dir}/out")
    with pytest.raises(Exception, match="batch 2"):
        refresh_batch(facts, 3, tables["purchase_prices"], f"{scratch_dir}/s", f"{scratch_dir}/out")
