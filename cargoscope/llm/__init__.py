"""Operators for preparing text and web corpora as model training data."""
