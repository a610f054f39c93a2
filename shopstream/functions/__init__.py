"""Column expressions: event time, row filters and visitor hashing."""
