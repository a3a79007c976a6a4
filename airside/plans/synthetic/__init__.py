"""Synthetic test data of any size. Output is deterministic for a given seed, regardless of partitioning."""
