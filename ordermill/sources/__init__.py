"""Readers and writers: Parquet tables, catalog tables, JDBC and the order topic."""
