"""Readers and writers: Parquet datasets, CSV files, catalog tables and relational databases."""
