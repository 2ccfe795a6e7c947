"""Readers and writers for delivered files, CSV and Parquet tables, and upsertable tables."""
