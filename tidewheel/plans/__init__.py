"""Jobs and queries, grouped by topic.

A *job* takes input paths and an output directory, and writes tables to that directory. A *query*
takes a directory of stored tables and returns a DataFrame: either a report or a job's output for
those tables. Most queries have an accompanying ``.sql`` file with the equivalent DuckDB SQL.
"""
