"""Readers and writers: Parquet tables, CSV files and fitted models."""
