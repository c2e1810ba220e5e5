"""Operators that turn a crawl into training data for language models.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, an operator preserves all input rows (including duplicates) and
columns; an output column overwrites any input column of the same name.

Nothing else in the library imports this package.
"""
