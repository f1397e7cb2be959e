"""Operators that turn web pages and documents into training data for language models.

See this package's README for details. Nothing else in the library depends on this package.
"""
