"""Readers and writers: raw CSV, landed Parquet, published tables."""
