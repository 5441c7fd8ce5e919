"""Readers and writers for Parquet tables, CSV, text files, relational databases and per-site folders."""
