"""Batch jobs: each reads and validates its inputs, applies operators and writes the result."""
