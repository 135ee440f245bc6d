"""The reporting warehouse's data contract with the sales store, and the logic that keeps its tables in sync."""
