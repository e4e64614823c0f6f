"""Taxi trips: a null audit, time features, and linear models of the fare."""
