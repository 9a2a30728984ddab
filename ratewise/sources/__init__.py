"""Readers and writers: Parquet tables, text files and the keyed upsert table."""
