"""Readers for the bank's tables: Parquet, semicolon-delimited files and export directories."""
