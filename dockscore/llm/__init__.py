"""Operators that prepare text, web pages and embeddings for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators treat null text as
empty, process duplicate rows like any other row, return no rows for empty input, and overwrite input columns
that have the same name as a column they add.
"""
