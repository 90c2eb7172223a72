"""Readers for the shop's source tables: Parquet, catalog, JDBC, CSV and streaming."""
