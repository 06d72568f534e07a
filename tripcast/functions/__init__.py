"""Column expressions for timestamps, distances, labels and deterministic sampling."""
