"""Load, validate, publish and report on retail sales and customer data with Spark."""

__version__ = "0.1.0"
