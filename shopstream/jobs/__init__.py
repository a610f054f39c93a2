"""Resumable jobs that read landed files or topics and write result tables.

A job takes a ``Runner``, its inputs and its settings, starts its queries and returns its main
table. Output depends only on the data received so far, not on batch sizes or restarts.
"""
