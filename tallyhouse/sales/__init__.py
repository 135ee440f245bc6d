"""Parsing, validation and change detection for sales records."""
