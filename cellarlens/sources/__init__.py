"""Readers and writers: Parquet tables, raw CSV files and lines, catalog tables, JDBC."""
