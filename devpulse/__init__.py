"""Ingest, model and analyse public code-hosting activity with PySpark."""

__version__ = "0.1.0"
