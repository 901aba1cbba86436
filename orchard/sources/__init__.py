"""Readers and writers: Parquet tables, delimited text, ragged itemset text."""
