"""Structured Streaming jobs with exactly-once outputs.

Plain streaming aggregations use Spark's state store. Order-sensitive jobs cannot, because a
stateful operator processes all rows for a key in a single task. Instead, they run the block
operators on each micro-batch and persist state in Parquet tables alongside their outputs. The same
applies to jobs that need a value from before the current batch or must expose open windows.
"""
