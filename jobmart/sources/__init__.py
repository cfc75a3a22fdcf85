"""Readers and writers: the Parquet input tables, CSV files and the CSV tree."""
