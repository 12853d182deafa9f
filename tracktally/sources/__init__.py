"""Readers and writers for external data: Parquet tables, CSV folders and uploaded files."""
