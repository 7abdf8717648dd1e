"""Readers and writers: Parquet tables, raw CSV lines, CSV exports, JDBC and model folders."""
