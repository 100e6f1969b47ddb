"""Queries that build the modelling cohort and audit the source case file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.jobs.exploration import COHORT_VIEW
from wardcast.operators import audit
from wardcast.operators.cohort import (
    attrition,
    match_value_lists,
    positives,
    register_temp_view,
)
from wardcast.operators.tallies import as_tally
from wardcast.plans.inputs import read_cases, read_cohort
from wardcast.schema import (
    CASE_ID,
    CASE_TEXT_COLUMNS,
    DEATH_DATE,
    MODEL_COLUMNS,
    STATE,
    SYMPTOM_DATE,
)
from wardcast.sources.tables import read_table

PREVIEW_ROWS = 10


def positive_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive cases with no nulls in the model columns, read through the ``cohort`` temp view."""
    return register_temp_view(
        read_cohort(spark, data_dir).select(CASE_ID, *MODEL_COLUMNS), COHORT_VIEW
    )


def first_cases_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cohort rows with the smallest ids as a deterministic preview."""
    return (
        read_cohort(spark, data_dir)
        .select(CASE_ID, *MODEL_COLUMNS)
        .orderBy(CASE_ID)
        .limit(PREVIEW_ROWS)
    )


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the case file, overall and among positive cases."""
    return audit.count_nulls(read_cases(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the case file rows excluded as not positive, dropped for nulls, and retained in the cohort."""
    return attrition(as_tally(read_cases(spark, data_dir)), MODEL_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for every text column, to expose inconsistent spellings."""
    return audit.count_values(read_cases(spark, data_dir), CASE_TEXT_COLUMNS)


def cases_in_state_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match positive cases to each manually maintained state list by state of residence."""
    state_lists_df = read_table(spark, data_dir, "state_lists")
    matched_df = match_value_lists(
        positives(read_cases(spark, data_dir)), STATE, state_lists_df, member="entidad"
    )
    return matched_df.select("list_name", CASE_ID, STATE, SYMPTOM_DATE, DEATH_DATE)
