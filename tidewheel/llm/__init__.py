"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with the columns ``doc_id`` and ``text``, and process each text
without truncation. Nothing else in the library depends on this package.
"""
