"""Readers and writers for delimited files, line archives, Parquet tables and published outputs."""
