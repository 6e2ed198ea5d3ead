"""Readers and writers: table folders, Parquet, CSV, catalog tables, topics, JDBC, models."""
