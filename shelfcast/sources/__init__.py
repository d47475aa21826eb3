"""Readers and writers for source tables, raw CSV files, store uploads and published results."""
