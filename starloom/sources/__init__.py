"""Readers and writers for the three feed formats, the warehouse and scratch tables."""
