"""Operators that prepare text and web tables as training data."""
