"""Batch jobs that read input directories and write tables, models and reports."""
