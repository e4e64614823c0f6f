"""Data pipelines, one package per domain.

Each package contains its transformations, a ``job`` module that runs them from raw input to output
tables, a ``queries`` module with standalone queries over a data directory, and a ``sql`` module
with independent DuckDB reference implementations of those queries for the tests to compare against.
"""
