"""Keyed stream and batch analytics on PySpark, robust to key skew."""

__version__ = "0.1.0"
