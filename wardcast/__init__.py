"""Cohort analytics and hospitalisation-risk models for epidemic case data, on Spark."""

__version__ = "0.1.0"
