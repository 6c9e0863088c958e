"""Readers: Parquet input tables, order and stock CSV files, JSON catalog, REST feed, JDBC."""
