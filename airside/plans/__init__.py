"""Batch jobs, grouped by domain.

Most consist of a transformation from DataFrames to a DataFrame, and an entry point
``run_<job>(spark, data_dir, ...)`` that reads the input tables and writes any changes.
"""
