"""Restartable multi-step pipelines that load, publish or export tables."""
