"""Readers and writers: parquet tables, text files with line numbers."""
