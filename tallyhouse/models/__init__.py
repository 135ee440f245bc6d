"""Models trained on the sales store, each with a holdout set for evaluation."""
