"""Readers and writers for Parquet tables, CSV text and files, the table store and databases."""
