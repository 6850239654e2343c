"""Atomic, idempotent Parquet sinks that are safe under reruns and micro-batch replays."""
