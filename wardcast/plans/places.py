"""Queries that aggregate cases and deaths by location and date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from wardcast.jobs.exploration import chart_state_series, chart_states_by_name
from wardcast.operators import crosstabs, rates, series
from wardcast.operators.tallies import as_tally
from wardcast.plans.inputs import read_cases, read_positives
from wardcast.runtime import create_scratch_dir
from wardcast.schema import DEATH_DATE, OUTCOME, SYMPTOM_DATE

TOP = 10


def state_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the time-series stage: daily and cumulative cases and deaths for the top ten states by case count."""
    report = chart_state_series(
        read_cases(spark, data_dir), create_scratch_dir(spark, "series"), TOP
    )
    return report["series"].drop("place")


def named_state_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state time series as four wide tables with a column named after each state, and return their union."""
    report = chart_states_by_name(
        read_cases(spark, data_dir), create_scratch_dir(spark, "wide-series"), TOP
    )

    def pack_state_columns(table_name: str) -> DataFrame:
        (series_name, measure), states = (
            table_name.split("_"),
            report[table_name].columns[1:],
        )
        count_cols = [f"cell_{i}" for i in range(len(states))]
        return (
            report[table_name]
            .toDF("fecha", *count_cols)
            .select(
                lit(series_name).alias("series"),
                lit(measure).alias("measure"),
                "fecha",
                lit(states).cast("array<string>").alias("states"),
                array(*count_cols).cast("array<bigint>").alias("counts"),
            )
        )

    return reduce(DataFrame.union, map(pack_state_columns, report))


def state_cases_and_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive cases, hospitalisations and deaths per state; null states form their own group."""
    return series.count_cases_and_deaths(read_positives(spark, data_dir), ["entidad"])


def date_state_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate positive cases by symptom date and state, including zero counts and a bucket for null keys."""
    positives_df = read_positives(spark, data_dir).withColumnRenamed(
        SYMPTOM_DATE, "fecha"
    )
    return crosstabs.build_contingency_table(
        positives_df, row_key="entidad", column_key="fecha"
    ).select("fecha", "entidad", "n")


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by positive cases. Names are not unique, so the key includes the state."""
    return series.get_top_groups(
        read_positives(spark, data_dir), ["entidad", "municipio"], TOP
    )


def top_states_wide_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cumulative positive cases of the top ten states by case count to a row per date and a column per state."""
    long_df = series.build_top_series(
        read_positives(spark, data_dir), "entidad", SYMPTOM_DATE, TOP
    )
    return series.pivot_by_rank(long_df, "entidad", TOP, legend="states")


def top_states_daily_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily deaths of the top ten states by case count to a row per date and a column per state."""
    long_df = series.build_top_series(
        read_positives(spark, data_dir), "entidad", DEATH_DATE, TOP
    )
    return series.pivot_by_rank(long_df, "entidad", TOP, legend="states", measure="n")


def top_death_states_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative deaths for the top ten states by death count."""
    return series.build_top_series(
        read_positives(spark, data_dir),
        "entidad",
        DEATH_DATE,
        TOP,
        rank_by="dated_rows",
    )


def top_municipality_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative positive cases for each state's top ten municipalities by case count."""
    positives_df = read_positives(spark, data_dir).dropna(subset=["entidad"])
    return series.build_top_series(
        positives_df, "municipio", SYMPTOM_DATE, TOP, within=["entidad"]
    ).drop("place")


def weekly_hospitalisation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's weekly and cumulative hospitalisation rates by week of symptom onset."""
    complete_df = read_positives(spark, data_dir).dropna(
        subset=["entidad", SYMPTOM_DATE, OUTCOME]
    )
    return rates.compute_weekly_rates(as_tally(complete_df), SYMPTOM_DATE, ["entidad"])
