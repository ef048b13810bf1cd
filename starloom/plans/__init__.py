"""Jobs that write to the warehouse, and dry runs of those jobs on a fork."""
