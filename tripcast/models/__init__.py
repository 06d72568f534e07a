"""Training, persistence, scoring, evaluation and comparison of tree models."""
