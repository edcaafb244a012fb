"""Readers and writers for CSV, Parquet, catalog tables, database tables and views."""
