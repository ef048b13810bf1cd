"""Profile the flat feed: its columns, its redundancy and the normalised schema it implies."""
