"""Batch jobs, organized by subject area.

Each module contains transformations, which take and return DataFrames, and `run_*` entry points,
which take a SparkSession and the raw feed directory. Entry points that write output accept an
`output_root`; if it is omitted, the output only persists for the lifetime of the application.
"""
