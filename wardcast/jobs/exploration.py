"""Descriptive analysis of positive cases: cohort profiles and time series by state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.operators import crosstabs, distribution, rates, series
from wardcast.operators.cohort import attrition, positives, select_cohort
from wardcast.operators.tallies import as_tally, aggregate_tally
from wardcast.runtime import collect_at_most, materialise
from wardcast.schema import (
    AGE,
    CASE_ID,
    FLAGS,
    MODEL_COLUMNS,
    OUTCOME,
    RESULT,
    SEX,
    STATE,
)
from wardcast.sinks.report import Report, write_report

COHORT_VIEW = "cohort"
WIDE_MEASURES = {"daily": "n", "cumulative": "cumulative"}


def register_cohort_view(cases: DataFrame) -> None:
    select_cohort(cases).select(CASE_ID, *MODEL_COLUMNS).createOrReplaceTempView(
        COHORT_VIEW
    )


def profile_cohort(cases: DataFrame, output: str) -> Report:
    """Profile the class balance, ages and conditions of positive cases, and register the temp view ``cohort``.

    The case file is scanned once; all tables are built from its aggregated counts.
    """
    register_cohort_view(cases)
    counts = materialise(
        aggregate_tally(as_tally(positives(cases)), RESULT, *MODEL_COLUMNS)
    )
    cohort = select_cohort(counts)
    by_class = distribution.with_patient_groups(cohort)
    tables = {
        "summary": crosstabs.profile_values(cohort, (OUTCOME, SEX, *FLAGS)),
        "null_removal": attrition(counts, MODEL_COLUMNS).select(
            "n_removed", "n_cohort", "removed_share"
        ),
        "age_histograms": distribution.compute_histogram(
            by_class, AGE, [distribution.GROUP]
        ),
        "age_box_plots": distribution.compute_box_stats(
            by_class, AGE, [distribution.GROUP]
        ),
        "class_balance": crosstabs.class_balance(cohort),
        "cross_tables": crosstabs.build_class_crosstabs(cohort, (SEX, *FLAGS)),
        "condition_rates": rates.rank_by_rate(rates.condition_rates(cohort)),
    }
    return write_report(tables, output)


def chart_state_series(
    cases: DataFrame,
    output: str,
    top: int = 10,
    dates: Mapping[str, str] = series.CASE_AND_DEATH_DATES,
) -> Report:
    """Write daily and cumulative ``series`` for the states with the most positive cases, one per named date column."""
    unpivoted_df = series.unpivot_dates(
        positives(cases).withColumnRenamed(STATE, "entidad"), dates
    )
    return write_report(
        {
            "series": series.build_top_series(
                unpivoted_df, "entidad", "fecha", top, within=["series"]
            )
        },
        output,
    )


def chart_states_by_name(
    cases: DataFrame,
    output: str,
    top: int = 10,
    dates: Mapping[str, str] = series.CASE_AND_DEATH_DATES,
    place: str = STATE,
) -> Report:
    """Write the state series as wide tables ``<series>_daily`` and ``<series>_cumulative``, with a column per state."""
    unpivoted_df = series.unpivot_dates(
        positives(cases).select(col(place).alias("entidad"), *set(dates.values())),
        dates,
    )
    long_df = materialise(
        series.build_top_series(
            unpivoted_df, "entidad", "fecha", top, within=["series"]
        )
    )
    states = sorted(
        state
        for (state,) in collect_at_most(
            long_df.select("entidad").distinct(), top, "states"
        )
    )
    tables = {
        f"{name}_{measure}": series.pivot_by_name(
            long_df.filter(long_df.series == name), "entidad", states, column
        )
        for name in dates
        for measure, column in WIDE_MEASURES.items()
    }
    return write_report(tables, output)
