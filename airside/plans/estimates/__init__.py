"""Approximate metrics from bounded-size sketches that can be merged across tasks and days."""
