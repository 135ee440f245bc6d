"""I/O for the table store, JSON batch files, reject files and database connections."""
