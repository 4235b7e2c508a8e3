"""Operators that convert a text corpus into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Operators that add columns overwrite existing columns
of the same name and preserve all others. Nothing else in the library depends on this package.
"""
