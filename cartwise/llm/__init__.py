"""Operators that prepare training data for language models.

Nothing else in the library imports this package, so a deployment that only
runs the shop reports can leave it out.
"""
