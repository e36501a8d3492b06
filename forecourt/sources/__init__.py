"""Readers and writers for CSV, text, Parquet, catalog tables and tables persisted across runs."""
