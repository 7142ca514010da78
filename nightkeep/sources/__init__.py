"""Readers and writers for versioned Parquet tables, response files and relational databases."""
