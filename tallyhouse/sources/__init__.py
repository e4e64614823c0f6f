"""Utilities for reading input files and storing results as named tables."""
