"""Ingestion and export: copying, validating, archiving and sampling records."""
