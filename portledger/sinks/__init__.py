"""Idempotent Parquet sinks that are safe to retry after an interrupted run."""
