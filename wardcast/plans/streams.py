"""Queries that run a streaming job over a stored table's files and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.jobs.scoring import publish_model
from wardcast.models.store import ModelStore
from wardcast.plans.inputs import read_cases
from wardcast.runtime import create_scratch_dir
from wardcast.schema import DEATH_DATE, OUTCOME, RESULT, STATE
from wardcast.sources.tables import stream_table
from wardcast.streaming import ingest, tracking


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV lines and return the skipped, accepted, rejected and incomplete counts per file."""
    lines = stream_table(spark, data_dir, "case_csv_lines")
    return ingest.ingest_csv_lines(lines, create_scratch_dir(spark, "csv-stream"))[
        "account"
    ]


def stream_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses and return daily counts of responses, failures, records and stored positive cases."""
    pages = stream_table(spark, data_dir, "api_pages")
    return ingest.ingest_api_pages(pages, create_scratch_dir(spark, "api-stream"))[
        "account"
    ]


def stream_current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each case from the update stream, handling late and duplicate updates."""
    updates = stream_table(spark, data_dir, "case_updates")
    columns = (RESULT, OUTCOME, STATE, DEATH_DATE)
    return tracking.track_current_cases(
        updates, create_scratch_dir(spark, "case-stream"), columns
    )


def stream_state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative positive cases and deaths per state from the case stream."""
    cases = stream_table(spark, data_dir, "case_records")
    return tracking.track_state_series(
        cases, create_scratch_dir(spark, "series-stream")
    )


def stream_condition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospitalisation rates per condition, maintained as updates add, correct and retract cases."""
    updates = stream_table(spark, data_dir, "case_updates")
    return tracking.track_condition_rates(
        updates, create_scratch_dir(spark, "rate-stream")
    )


def stream_subject_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model, score the subject stream with it and summarise the results by day and status."""
    store = ModelStore(spark, create_scratch_dir(spark, "models"))
    publish_model(read_cases(spark, data_dir), store)
    subjects = stream_table(spark, data_dir, "test_subjects")
    return ingest.score_requests(
        subjects, store.load(), create_scratch_dir(spark, "score-stream")
    )["daily_risk"]


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's daily confusion counts and accuracy from the score stream."""
    scores = stream_table(spark, data_dir, "triage_scores")
    return tracking.track_daily_confusion(
        scores, create_scratch_dir(spark, "confusion-stream")
    )
