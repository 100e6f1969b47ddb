"""Queries for risk model monitoring and risk-adjusted regional comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.jobs import monitoring
from wardcast.plans.inputs import read_cases
from wardcast.runtime import create_scratch_dir
from wardcast.sources.tables import read_table


def monthly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest: for each month, refit on all earlier cases and evaluate on that month."""
    return monitoring.backtest(
        read_cases(spark, data_dir), create_scratch_dir(spark, "backtest")
    )["months"]


def risk_adjusted_admissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed hospitalisations with those expected from the case mix, per state, municipality and sector."""
    return monitoring.compare_admissions(
        read_cases(spark, data_dir), create_scratch_dir(spark, "admissions")
    )["admissions"]


def subject_covariate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the scored subjects and the training cohort, per day and covariate."""
    return monitoring.subject_drift(
        read_cases(spark, data_dir), read_table(spark, data_dir, "test_subjects")
    )
