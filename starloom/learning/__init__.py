"""Models trained on warehouse data. Predictions are returned alongside the actual outcomes."""
