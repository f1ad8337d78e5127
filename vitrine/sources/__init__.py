"""Readers and writers: raw CSV exports, Parquet datasets, the postal-code lookup store."""
