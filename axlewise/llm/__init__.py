"""Operators that prepare text corpora for training language models.

Operators that annotate a table return all of its rows and columns. An input column with the same name as an
output column is overwritten; all other columns pass through unchanged, regardless of name.
"""
