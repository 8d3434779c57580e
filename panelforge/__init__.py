"""Spark jobs for entity-by-period tables: clean raw feeds, build a panel, profile it, forecast the
next period with MLlib and choose the best selection under budget, quota and per-group limits."""

__version__ = "0.1.0"
