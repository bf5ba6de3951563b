"""Readers and writers for delimited text, relational tables and versioned Parquet tables."""
