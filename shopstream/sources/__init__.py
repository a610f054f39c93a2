"""Data sources: typed Parquet tables, raw log lines, text files and message topics."""
