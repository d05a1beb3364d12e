"""Preparing text, vectors and web pages as training data for language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
delivered tables. Nothing else in the library imports this subpackage.
"""
