"""Readers and writers: Parquet tables, raw CSV, remote files, SQL databases and report directory trees."""
