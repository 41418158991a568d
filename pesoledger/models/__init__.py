"""Lightweight models that are fitted with aggregations and stored as tables for scoring."""
