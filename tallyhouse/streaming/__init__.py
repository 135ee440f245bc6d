"""Structured Streaming load and monitoring jobs that can be stopped and resumed."""
