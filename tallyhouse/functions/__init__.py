"""Column expressions that use only Spark built-in functions.

Each helper takes a column name (or any SQL expression) and returns a ``Column``. None of them
raises on malformed input or depends on the session time zone.
"""
