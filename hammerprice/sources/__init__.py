"""Readers and writers: Parquet store tables, landed JSON, CSV exports and JDBC."""
