"""Parse and validate customer records, and merge them into the customer master."""
