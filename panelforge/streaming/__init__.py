"""Incremental ingestion: a restartable stream that keeps the cleaned split-season table current,
and an idempotent per-file merge for re-delivered season files."""
