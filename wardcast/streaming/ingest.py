"""Append-only streaming ingestion of case updates, CSV lines, API responses and scoring requests.

The streams are stateless and have no watermark, so late data is never dropped. Each function processes
the available input and returns the current contents of its tables. Running totals are also persisted: a
second stream aggregates the rows newly written by the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from wardcast.models.risk import RiskModel
from wardcast.operators.cohort import is_complete, is_positive
from wardcast.schema import (
    CASE_COLUMNS,
    MODEL_COLUMNS,
    PUBLISHED_ON,
    SUBJECT_SCHEMA,
    enforce_schema,
)
from wardcast.sinks.history import PARTITION_COLUMN, repartition_by_day
from wardcast.sinks.report import Report
from wardcast.sources import api, case_csv
from wardcast.streaming.runner import AppendOnlyTable

POSITIVES = "positives"
USED = "used"
SET_ASIDE = "set_aside"


def ingest_history(updates: DataFrame, location: str) -> DataFrame:
    """Append all incoming updates to the history table, partitioned by publication date."""
    partitioned = repartition_by_day(
        updates.withColumn(PARTITION_COLUMN, col(PUBLISHED_ON))
    )
    return AppendOnlyTable.catch_up(
        partitioned, location, "history", PARTITION_COLUMN
    ).read()


def ingest_csv_lines(lines: DataFrame, location: str) -> Report:
    """Validate incoming CSV lines and return typed ``cases``, a ``quarantine`` and per-file counts (``account``).

    The first two are partitions of one table and the counts are derived from it, so all three stay consistent.
    """
    table = AppendOnlyTable.catch_up(
        case_csv.prepare_for_storage(case_csv.validate_lines(lines)),
        location,
        "lines",
        "status",
    )

    def count_by_file(df: DataFrame) -> DataFrame:
        status = col("status")
        return df.groupBy("file_id").agg(
            count("*").alias("n_lines"),
            *(
                count_if(status == name).alias(f"n_{name}")
                for name in case_csv.STATUSES
            ),
            count_if((status == case_csv.ACCEPTED) & ~is_complete(MODEL_COLUMNS)).alias(
                "n_incomplete"
            ),
        )

    totals = table.account(count_by_file, ["file_id"])
    ingested = table.read()
    return {
        "cases": case_csv.accepted(ingested),
        "quarantine": case_csv.rejected(ingested),
        "account": totals,
    }


def ingest_api_pages(pages: DataFrame, location: str) -> Report:
    """Ingest API responses and return ``positives``, invalid pages (``set_aside``) and daily counts (``account``).

    Each body is parsed once and written to a single table partitioned by row category (``shelf``) and day.
    """
    is_page = col("record_no").isNull()
    is_failed = col("n_records").isNull()
    categorised = (
        api.parse_pages_and_cases(pages)
        .filter(is_page | is_positive())
        .withColumn(
            "shelf",
            when(~is_page, POSITIVES).when(is_failed, SET_ASIDE).otherwise(USED),
        )
        .withColumn(PARTITION_COLUMN, api.fetched_date())
    )
    table = AppendOnlyTable.catch_up(
        repartition_by_day(categorised),
        location,
        "responses",
        "shelf",
        PARTITION_COLUMN,
    )
    category = col("shelf")

    def count_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(col(PARTITION_COLUMN).alias("fecha")).agg(
            count_if(category != POSITIVES).alias("n_pages"),
            count_if(category == SET_ASIDE).alias("n_failed"),
            F.sum(when(category == USED, col("n_records")).otherwise(0)).alias(
                "n_records"
            ),
            count_if(category == POSITIVES).alias("n_positive"),
        )

    totals = table.account(count_by_day, ["fecha"])
    ingested = table.read()
    record_columns = (
        "page_id",
        "fetched_at",
        "record_no",
        *CASE_COLUMNS,
        PARTITION_COLUMN,
    )
    return {
        POSITIVES: ingested.filter(category == POSITIVES).select(*record_columns),
        SET_ASIDE: ingested.filter(category == SET_ASIDE).select(
            *pages.columns, "outcome"
        ),
        "account": totals,
    }


def score_requests(subjects: DataFrame, model: RiskModel, location: str) -> Report:
    """Score incoming requests and return the subjects' ``scores`` and the ``daily_risk`` by status."""
    scored = model.score(enforce_schema(subjects, SUBJECT_SCHEMA)).select(
        "subject_id", "requested_at", "status", "p1", "prediction"
    )
    table = AppendOnlyTable.catch_up(scored, location, "scores")

    def aggregate_daily_scores(scores: DataFrame) -> DataFrame:
        grouped = scores.groupBy(
            col("requested_at").cast("date").alias("fecha"), "status"
        )
        return grouped.agg(count("*").alias("n"), F.sum("p1").alias("sum_p1"))

    totals = table.account(aggregate_daily_scores, ["fecha", "status"])
    return {
        "scores": table.read(),
        "daily_risk": totals.selectExpr(
            "fecha", "status", "n", "sum_p1 / n AS mean_p1"
        ),
    }
