"""Shared DataFrame operations designed to handle skewed keys."""
