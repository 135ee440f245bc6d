"""Read-only reports on the sales store, the customer master and the warehouse."""
