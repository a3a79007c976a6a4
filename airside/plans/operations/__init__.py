"""Operational rules: base airports, arrivals, runway release and validation, and dispatcher and runway assignment."""
