"""Batch jobs: each takes DataFrames and a location, and writes its tables there."""
