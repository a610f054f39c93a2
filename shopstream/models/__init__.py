"""Models trained on the event tables. Training is deterministic for a given input."""
