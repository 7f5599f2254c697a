"""Incremental maintenance of stored tables from change logs."""
