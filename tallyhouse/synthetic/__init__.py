"""Deterministic synthetic test data at any scale."""
