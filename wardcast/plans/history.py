"""Queries that load the daily feed into tables and reconstruct point-in-time views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit, when

from wardcast.jobs import history
from wardcast.operators import versions
from wardcast.operators.cohort import is_positive, select_cohort
from wardcast.plans.inputs import read_cases
from wardcast.runtime import create_scratch_dir
from wardcast.schema import (
    CASE_ID,
    MODEL_COLUMNS,
    OUTCOME,
    PUBLISHED_ON,
    RESULT,
    UPDATE_ID,
)
from wardcast.sinks.history import PARTITION_COLUMN
from wardcast.sources import api
from wardcast.sources.tables import read_table

DAILY_RUNS = 3
MISSED_DAYS = 7
MERGE_BATCHES = 3
LOOK_BACK_DAYS = 14
SLICE_DAYS = {"day": 1, "week": 7}

_SHOWN = (UPDATE_ID, CASE_ID, RESULT, OUTCOME)


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_updates")


def daily_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily loads for the last three publication dates, rerun the last load, and return the history table."""
    feed_df = history.with_publication_partition(_read_updates(spark, data_dir))
    table = history.open_history(spark, create_scratch_dir(spark, "history"))
    latest_dates_df = (
        feed_df.select(PARTITION_COLUMN)
        .distinct()
        .orderBy(desc(PARTITION_COLUMN))
        .limit(DAILY_RUNS)
    )
    run_dates = sorted(day for (day,) in latest_dates_df.collect())
    runs = [
        (day, history.APPEND if index else history.OVERWRITE)
        for index, day in enumerate(run_dates)
    ]
    for run_date, mode in runs + runs[-1:]:
        history.daily_load(feed_df, table, run_date, mode)
    return table.read().select(*_SHOWN, PARTITION_COLUMN, history.LOADED_ON)


def api_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API history counts per fetch date, after an initial load and an incremental load of the latest date."""
    pages_df = read_table(spark, data_dir, "api_pages")
    records_df = history.parse_pages_with_fetch_partition(pages_df)
    table = history.open_history(
        spark, create_scratch_dir(spark, "api-history"), records_df.schema
    )
    if run_date := pages_df.agg(F.max(api.fetched_date())).first()[0]:
        history.daily_load(
            records_df, table, run_date - timedelta(days=1), history.OVERWRITE
        )
        history.daily_load(records_df, table, run_date, history.APPEND)
    return (
        table.read()
        .groupBy(PARTITION_COLUMN)
        .agg(
            count_if(col("record_no") == 1).alias("n_pages"),
            count("*").alias("n_records"),
            count_distinct(CASE_ID).alias("n_cases"),
            count_if(is_positive()).alias("n_positive"),
        )
    )


def history_day_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time updates, reload the partition with the most late arrivals, and return counts per partition."""
    feed_df = history.with_publication_partition(_read_updates(spark, data_dir))
    is_late = versions.is_late()
    table = history.open_history(spark, create_scratch_dir(spark, "history"))
    run_date, reload_date = feed_df.agg(
        F.max(PARTITION_COLUMN),
        F.mode(when(is_late, col(PARTITION_COLUMN)), deterministic=True),
    ).first()
    if run_date:
        history.daily_load(feed_df.filter(~is_late), table, run_date, history.OVERWRITE)
    if reload_date:
        history.reload_day(feed_df, table, reload_date, run_date)
    return (
        table.read()
        .groupBy(PARTITION_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(CASE_ID).alias("n_cases"),
            count_if(is_late).alias("n_late"),
        )
    )


def history_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a history table that is a week behind and report the rows added to each partition."""
    updates_df = _read_updates(spark, data_dir)
    received_date = versions.received_date()
    table = history.open_history(spark, create_scratch_dir(spark, "history"))
    if run_date := versions.get_latest_publication_date(updates_df):
        last_run_date = run_date - timedelta(days=MISSED_DAYS)
        history.backfill(
            updates_df.filter(received_date <= last_run_date), table, last_run_date
        )
        history.backfill(
            updates_df.filter(received_date >= last_run_date), table, run_date
        )
    is_new = col(history.LOADED_ON) == lit(run_date)
    return (
        table.read()
        .groupBy(PARTITION_COLUMN)
        .agg(
            count_if(~is_new).alias("n_before"),
            count_if(is_new).alias("n_added"),
            count("*").alias("n_after"),
        )
    )


def history_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slices of the history table for the last day and the last seven calendar days."""
    updates_df = _read_updates(spark, data_dir)
    table = history.open_history(spark, create_scratch_dir(spark, "history"))
    if run_date := versions.get_latest_publication_date(updates_df):
        history.daily_load(
            history.with_publication_partition(updates_df),
            table,
            run_date,
            history.OVERWRITE,
        )
    day_df, week_df = (
        table.window(run_date, days).select(
            lit(name).alias("slice_name"), PARTITION_COLUMN, *_SHOWN
        )
        for name, days in SLICE_DAYS.items()
    )
    return day_df.unionByName(week_df)


def current_cases_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cases table after seeding it from the case file and upserting feed batches in arrival order."""
    table = history.open_current_cases(
        spark, create_scratch_dir(spark, "current-cases")
    )
    history.seed_current_cases(read_cases(spark, data_dir), table)
    for batch_df in versions.split_into_arrival_batches(
        _read_updates(spark, data_dir), MERGE_BATCHES
    ):
        history.merge_updates(batch_df, table)
    return table.read().drop(PUBLISHED_ON)


def cohort_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling cohort as of two weeks before the latest publication date, with one row per case."""
    updates_df = _read_updates(spark, data_dir)
    as_of_updates_df = versions.filter_as_of(
        updates_df, versions.get_latest_publication_date(updates_df, LOOK_BACK_DAYS)
    )
    # Case file rows can be pre-filtered to the cohort, but updates cannot, as they may remove a case from it.
    snapshot_df = versions.get_current_versions(
        select_cohort(read_cases(spark, data_dir)), as_of_updates_df
    )
    return select_cohort(snapshot_df).select(CASE_ID, UPDATE_ID, *MODEL_COLUMNS)


def published_positives_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's positive case and death totals as of every publication date."""
    return versions.compute_published_totals(
        read_cases(spark, data_dir), _read_updates(spark, data_dir)
    )


def approx_distinct_updated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's daily and cumulative distinct case counts per publication date."""
    return versions.estimate_distinct_cases(_read_updates(spark, data_dir))
