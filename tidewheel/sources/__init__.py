"""Data sources: stored tables, file streams and synthetic data generators."""
