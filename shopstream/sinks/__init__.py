"""Parquet sinks that write each micro-batch exactly once."""
