"""Column-level expressions for cell parsing and monetary arithmetic."""
