"""Flights: ingestion of per-airport departure and arrival CSV files, and route delay analysis."""
