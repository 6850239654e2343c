"""Sums, lists and custom aggregates in tumbling windows."""
