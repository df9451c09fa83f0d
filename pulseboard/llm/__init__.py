"""Operators for preparing text corpora as training data.

Each module holds one operator with its own interface; `queries` applies them to the
standard tables. Nothing outside this package imports it.
"""
