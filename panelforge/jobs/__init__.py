"""Runnable jobs. Each takes a session and the folder holding the raw feeds (one parquet file per
feed, named after it) and returns the job's result as a DataFrame; jobs that publish a table write
it under the session's shared work folder and return the table read back."""
