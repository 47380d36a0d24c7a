"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator reads the ``doc_id`` and ``text`` columns, treats null
text as an empty string, processes texts of any length without truncation, ignores all other
columns regardless of their names, and returns no rows for empty input.
"""
