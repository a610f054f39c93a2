"""Domain-agnostic DataFrame operators for event data."""
