"""Spark jobs for web sessions, user activity, advertising, taxi trips and flight delays."""

__version__ = "0.1.0"
