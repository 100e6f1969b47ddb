"""Commands that run streaming jobs over newly landed files."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from wardcast.cli.common import STORE_OPTION, VERSION_OPTION, command, option
from wardcast.models.store import ModelStore
from wardcast.sinks.report import write_report
from wardcast.sources.tables import stream_landing_files
from wardcast.streaming import ingest, tracking

# Each stream's input table and job. Scoring needs a model too, and has a command of its own.
JOBS = {
    "history": ("case_updates", ingest.ingest_history),
    "csv-lines": ("case_csv_lines", ingest.ingest_csv_lines),
    "api-pages": ("api_pages", ingest.ingest_api_pages),
    "current-cases": ("case_updates", tracking.track_current_cases),
    "state-series": ("case_records", tracking.track_state_series),
    "condition-rates": ("case_updates", tracking.track_condition_rates),
    "daily-confusion": ("triage_scores", tracking.track_daily_confusion),
}

FOLDER_OPTIONS = (
    option("--landing", "the folder in which Parquet files land"),
    option("--location", "the stream's own folder, for its tables and checkpoints"),
)


@command(
    option("--job", "the stream to run", choices=tuple(JOBS)),
    *FOLDER_OPTIONS,
    option(
        "--output",
        "a new folder for a plain copy of the stream's tables as they then stand",
        default=None,
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have landed since the last run, then stop."""
    table, job = JOBS[args.job]
    result = job(stream_landing_files(spark, args.landing, table), args.location)
    if args.output:
        write_report(
            result if isinstance(result, dict) else {args.job: result}, args.output
        )


@command(*FOLDER_OPTIONS, STORE_OPTION, VERSION_OPTION)
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score the subjects that have landed since the last run, then stop."""
    model = ModelStore(spark, args.store).load(args.version)
    ingest.score_requests(
        stream_landing_files(spark, args.landing, "test_subjects"), model, args.location
    )


COMMANDS = (stream, stream_scores)
