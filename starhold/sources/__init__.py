"""Readers and writers: Parquet tables, headed CSV files and raw CSV export lines."""
