"""User activity pipeline: login reports from a wide-column accounts table and a CSV log."""
