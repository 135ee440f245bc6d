"""Read-only data quality audits of keys, constraints, logs and customer data."""
