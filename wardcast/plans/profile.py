"""Queries that profile positive cases by outcome class, age and pre-existing condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.arithmetic import floor_to_multiple
from wardcast.jobs.exploration import profile_cohort
from wardcast.operators import crosstabs, distribution, rates
from wardcast.operators.distribution import GROUP, with_patient_groups
from wardcast.operators.tallies import as_tally
from wardcast.plans.inputs import (
    read_cases,
    read_cohort,
    read_cohort_tally,
    read_positives,
)
from wardcast.runtime import create_scratch_dir
from wardcast.schema import AGE, CASE_ID, FLAGS, OUTCOME, PNEUMONIA, SEX

AGE_BAND_YEARS = 10


def cohort_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration stage and return summary statistics for each covariate value."""
    return profile_cohort(
        read_cases(spark, data_dir), create_scratch_dir(spark, "profile")
    )["summary"]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome class distribution, with mean age per class and the balancing ratio."""
    return crosstabs.class_balance(read_cohort_tally(spark, data_dir))


def age_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin density histograms of age for the full cohort and for each class."""
    return distribution.compute_histogram(
        with_patient_groups(read_cohort_tally(spark, data_dir)), AGE, [GROUP]
    )


def age_decade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per class in ten-year age bands and flag the band with the most cases."""
    return distribution.compute_class_histogram(
        read_cohort_tally(spark, data_dir), AGE, AGE_BAND_YEARS
    )


def age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics and the mean of age for the full cohort and for each class."""
    return distribution.compute_box_stats(
        with_patient_groups(read_cohort_tally(spark, data_dir)), AGE, [GROUP]
    )


def age_outlier_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases whose age is a box-plot outlier in the full cohort or within their class."""
    return distribution.find_outliers(read_cohort(spark, data_dir), AGE).select(
        GROUP, CASE_ID, AGE, "side"
    )


def approx_age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nearest-rank age quartiles of positive cases per municipality and class."""
    group_cols = ["entidad", "municipio", OUTCOME]
    return distribution.compute_nearest_rank_quartiles(
        as_tally(read_positives(spark, data_dir).dropna(subset=group_cols)),
        AGE,
        group_cols,
    )


def covariate_class_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sex, each flag and pneumonia against the outcome class."""
    return crosstabs.build_class_crosstabs(
        read_cohort_tally(spark, data_dir), (SEX, *FLAGS, PNEUMONIA)
    )


def class_share_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each outcome class per flag and value."""
    return crosstabs.compute_class_shares(read_cohort_tally(spark, data_dir), FLAGS)


def condition_rates_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pre-existing conditions by the hospitalisation rate of positive cases with each condition."""
    return rates.rank_by_rate(rates.condition_rates(read_cohort_tally(spark, data_dir)))


def condition_rates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pre-existing conditions by hospitalisation rate within each state, alongside the national rate."""
    return rates.compute_regional_rates(read_cohort_tally(spark, data_dir), "entidad")


def condition_rates_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hospitalisation rates with and without each condition, stratified by age band and sex."""
    banded_df = read_cohort_tally(spark, data_dir).withColumn(
        "age_from", floor_to_multiple(AGE, AGE_BAND_YEARS)
    )
    return rates.compute_risk_ratios(banded_df, ["age_from", SEX])


def condition_pair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hospitalisation rate for each pair of conditions, among cases that have both."""
    return rates.compute_pair_rates(read_cohort_tally(spark, data_dir))
