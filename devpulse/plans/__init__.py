"""Batch jobs for event ingestion, model builds and table maintenance."""
