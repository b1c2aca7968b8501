"""Readers and writers: raw snapshot and detail JSON, stored Parquet tables."""
