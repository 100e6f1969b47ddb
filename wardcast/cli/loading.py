"""Commands that ingest raw data and keep the stored tables up to date."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast import files
from wardcast.cli.common import (
    MULTILINE_OPTION,
    OUTPUT_OPTION,
    command,
    option,
    read_parquet,
)
from wardcast.jobs import history, ingest
from wardcast.schema import UPDATE_SCHEMA
from wardcast.sinks.history import PARTITION_COLUMN, HistoryTable
from wardcast.sinks.report import write_report
from wardcast.sources import api, csv_files

UPDATES_OPTION = option("--updates", "the daily feed, as Parquet")
PAGE_OPTIONS = (
    option("--input", "the landed responses"),
    option(
        "--format",
        "a table of pages, or a JSON file for each",
        choices=("parquet", "json"),
        default="parquet",
    ),
)
TABLE_OPTIONS = (
    option("--warehouse", "the folder that holds the tables"),
    option("--table", "the table's name, as 'table' or 'database.table'"),
)
RUN_DATE_OPTION = option(
    "--run-date", "the day of this run, as yyyy-mm-dd", type=date.fromisoformat
)
MODE_OPTION = option(
    "--mode",
    "start afresh, or add the run date only",
    choices=(history.OVERWRITE, history.APPEND),
)


def _read_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.updates, "case_updates")


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "json":
        return api.read_response_files(spark, args.input)
    return read_parquet(spark, args.input, "api_pages")


@contextmanager
def _open_history_for_write(
    spark: SparkSession, args: Namespace, rows: StructType = UPDATE_SCHEMA
) -> Iterator[HistoryTable]:
    """Yield the history table, then register its partitions in the catalog after the write."""
    table = history.open_history(spark, files.join(args.warehouse, args.table), rows)
    yield table
    table.register(args.table)


@command(
    option("--input", "the CSV: a file, folder or object-store address"),
    MULTILINE_OPTION,
    OUTPUT_OPTION,
)
def ingest_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load case CSV into a typed table, quarantining lines that fail schema validation."""
    report = ingest.load_case_csv(
        csv_files.read_case_csv(spark, args.input, multiline=args.multiline),
        args.output,
    )
    return report["quarantine"].groupBy("reason").count()


@command(
    *PAGE_OPTIONS,
    option(
        "--fields",
        "the record members to keep",
        nargs="+",
        default=ingest.API_COHORT_FIELDS,
    ),
    OUTPUT_OPTION,
)
def api_cohort(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the cohort of positive cases with no missing fields from landed open-data API responses."""
    return ingest.build_api_cohort(_read_pages(spark, args), args.output, args.fields)[
        "attrition"
    ]


@command(*PAGE_OPTIONS, *TABLE_OPTIONS, RUN_DATE_OPTION, MODE_OPTION)
def api_load(spark: SparkSession, args: Namespace) -> None:
    """Run the daily load of API records into the history table."""
    records = history.parse_pages_with_fetch_partition(_read_pages(spark, args))
    with _open_history_for_write(spark, args, records.schema) as table:
        history.daily_load(records, table, args.run_date, args.mode)


@command(UPDATES_OPTION, *TABLE_OPTIONS, RUN_DATE_OPTION, MODE_OPTION)
def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Run the daily load of updates into the date-partitioned history table."""
    with _open_history_for_write(spark, args) as table:
        history.daily_load(
            history.with_publication_partition(_read_updates(spark, args)),
            table,
            args.run_date,
            args.mode,
        )


@command(
    UPDATES_OPTION,
    *TABLE_OPTIONS,
    RUN_DATE_OPTION,
    option("--day", "the day to replace, as yyyy-mm-dd", type=date.fromisoformat),
)
def reload_day(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one date partition of the update history, leaving the others untouched."""
    with _open_history_for_write(spark, args) as table:
        history.reload_day(
            history.with_publication_partition(_read_updates(spark, args)),
            table,
            args.day,
            args.run_date,
        )


@command(UPDATES_OPTION, *TABLE_OPTIONS, RUN_DATE_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Insert missing updates into their date partitions in the history table."""
    with _open_history_for_write(spark, args) as table:
        history.backfill(_read_updates(spark, args), table, args.run_date)


@command(
    *TABLE_OPTIONS,
    option("--end", "the last day, as yyyy-mm-dd", type=date.fromisoformat),
    option(
        "--days", "how many calendar days (default: %(default)s)", type=int, default=1
    ),
    OUTPUT_OPTION,
)
def history_window(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a single day or a date range from a history table."""
    location = files.join(args.warehouse, args.table)
    window_df = HistoryTable(
        spark, location, spark.read.parquet(location).schema
    ).window(args.end, args.days)
    return (
        write_report({"window": window_df}, args.output)["window"]
        .groupBy(PARTITION_COLUMN)
        .count()
        .orderBy(PARTITION_COLUMN)
    )


@command(
    UPDATES_OPTION,
    *TABLE_OPTIONS,
    option(
        "--cases", "the Parquet case file that a new table starts from", default=None
    ),
)
def merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of updates into the table of current cases."""
    table = history.open_current_cases(spark, files.join(args.warehouse, args.table))
    if args.cases:
        history.seed_current_cases(
            read_parquet(spark, args.cases, "case_records"), table
        )
    history.merge_updates(_read_updates(spark, args), table)
    for folder in table.superseded_folders():
        print(f"no longer needed: {folder}")


COMMANDS = (
    ingest_csv,
    api_cohort,
    api_load,
    daily_load,
    reload_day,
    backfill,
    history_window,
    merge_updates,
)
