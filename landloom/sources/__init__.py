"""Readers and writers for Parquet directories, JSON and GeoJSON files, stored tables and databases."""
