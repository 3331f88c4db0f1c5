"""The command line runs the summary job and single queries."""

from __future__ import annotations

from cellarlens.__main__ import main


def test_summary_and_query_commands(spark, sf001, scratch_dir, capsys):
    main(["summary", "--input", sf001, "--output", f"{scratch_dir}/summary"])
    assert "rows written" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch_dir}/summary").count() > 0
    main(["query", "top_vendors_by_sales", "--input", sf001, "--show", "3"])
    assert "VendorName" in capsys.readouterr().out
