"""Reusable DataFrame transformations.

All operators are designed for skewed data: a single slide, segment or search, or the duplicates of
one row, may account for much of a table, so none processes such a group in a single task.
"""
