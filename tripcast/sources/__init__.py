"""Readers and writers for declared tables, CSV, delivered lines, requests and persisted state."""
