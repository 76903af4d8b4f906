"""Readers and writers: catalogue Parquet tables, delimited text, plain text,
JDBC databases and session-catalog tables."""
