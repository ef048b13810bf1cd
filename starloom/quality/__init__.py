"""Data quality checks for the feed before a load and for the warehouse after it."""
