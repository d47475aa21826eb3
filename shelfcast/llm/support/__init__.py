"""Utilities for the corpus operators: batching, word hashing, salted joins, ordering and connected components."""
