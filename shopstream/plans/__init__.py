"""Query plan utilities for handling data skew and tolerating executor loss."""
