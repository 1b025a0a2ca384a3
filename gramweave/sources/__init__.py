"""Readers and writers: Parquet tables, text files, label files, predictions."""
