"""Command line: run the library's jobs on a folder of Parquet input tables.

    python -m cellarlens summary   --input DIR --output DIR
    python -m cellarlens report    --input DIR --output DIR
    python -m cellarlens load-csv  --landing DIR --output DIR
    python -m cellarlens query NAME --input DIR [--show N]
    python -m cellarlens query NAME --summary DIR [--show N]   (answers from a stored summary)
"""

from __future__ import annotations

import argparse
import logging

from cellarlens import queries
from cellarlens.plans.report_job import run_analysis_report
from cellarlens.plans.summary import store_vendor_sales_summary
from cellarlens.session import build_session
from cellarlens.sources.csv_lines import load_purchase_lines, read_landed_lines
from cellarlens.sources.tables import load_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellarlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("summary", "report"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    p = sub.add_parser("load-csv")
    p.add_argument("--landing", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("query")
    p.add_argument("name")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--input")
    source.add_argument("--summary")
    p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if args.command == "summary":
        run = store_vendor_sales_summary(load_tables(spark, args.input), args.output)
        print(f"{run.rows} rows written to {run.location}; sales gaps filled: {run.sales_nulls}")
    elif args.command == "report":
        run_analysis_report(load_tables(spark, args.input), args.output).show(truncate=False)
    elif args.command == "load-csv":
        report = load_purchase_lines(read_landed_lines(spark, args.landing),
                                     f"{args.output}/purchases", f"{args.output}/quarantine")
        report.per_file.show(truncate=False)
    else:
        if args.summary:
            spark.conf.set(queries.STORED_SUMMARY, args.summary)
        getattr(queries, args.name)(spark, args.input or args.summary).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
