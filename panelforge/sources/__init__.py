"""Readers for the raw feeds: declared schemas, Parquet and CSV scans and inline lookups."""
