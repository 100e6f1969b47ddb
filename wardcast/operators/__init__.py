"""Reusable DataFrame transformations: cohorts, profiling, time series, statistical tests and metrics."""
