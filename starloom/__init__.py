"""Starloom loads a flat retail sales feed into a normalised warehouse and star schema."""

__version__ = "0.1.0"
