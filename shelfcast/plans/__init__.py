"""Batch jobs that chain operators and models and publish the results to the given paths."""
