"""Readers that load Parquet folders, SQL databases and exported documents with declared schemas."""
