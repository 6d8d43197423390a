"""Readers and writers for Parquet, delimited text, JSON documents, JDBC, snapshots and the catalog."""
