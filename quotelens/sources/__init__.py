"""Readers and writers: Parquet tables, CSV training files, JSON archives, topics and stores."""
