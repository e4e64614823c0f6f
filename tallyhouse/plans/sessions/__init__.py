"""Web sessions: a flattened snapshot, counts per country, and masked and redacted outputs."""
