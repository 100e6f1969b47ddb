"""Jobs that maintain the history tables and the table of current cases."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, StructType

from wardcast.operators import versions
from wardcast.operators.joins import first_per_key, prune_to_keys, reduce_hot_key_rows
from wardcast.runtime import estimate_sort_partitions
from wardcast.schema import CASE_ID, CASE_SCHEMA, PUBLISHED_ON, UPDATE_ID, UPDATE_SCHEMA
from wardcast.sinks.history import PARTITION_COLUMN, HistoryTable
from wardcast.sinks.keyed import KeyedTable
from wardcast.sources import api

OVERWRITE, APPEND = "overwrite", "append"
LOADED_ON = "loaded_on"

CURRENT_CASE_SCHEMA = StructType(
    [*CASE_SCHEMA, UPDATE_SCHEMA[UPDATE_ID], UPDATE_SCHEMA[PUBLISHED_ON]]
)


def open_history(
    spark: SparkSession, location: str, schema: StructType = UPDATE_SCHEMA
) -> HistoryTable:
    """Open a history table with the given schema plus load date and partition date columns."""
    date_fields = [
        StructField(LOADED_ON, DateType()),
        StructField(PARTITION_COLUMN, DateType()),
    ]
    return HistoryTable(
        spark,
        location,
        StructType(
            [field for field in schema if field.name != PARTITION_COLUMN] + date_fields
        ),
    )


def with_publication_partition(updates: DataFrame) -> DataFrame:
    return updates.withColumn(PARTITION_COLUMN, col(PUBLISHED_ON))


def parse_pages_with_fetch_partition(pages: DataFrame) -> DataFrame:
    """Parse valid pages into typed records, with the fetch date as the partition column."""
    return api.flatten_cases(pages).withColumn(PARTITION_COLUMN, api.fetched_date())


def _with_load_date(df: DataFrame, run_date: date) -> DataFrame:
    return df.withColumn(LOADED_ON, lit(run_date))


def daily_load(df: DataFrame, history: HistoryTable, run_date: date, mode: str) -> None:
    """Run the daily load. The input must already have the ``particion`` column.

    ``overwrite`` rebuilds the history from all rows through the run date. ``append`` inserts only
    the run date's rows that are not stored yet, so it is idempotent and never deletes data.
    """
    if mode == OVERWRITE:
        history.replace_all(
            _with_load_date(df.filter(col(PARTITION_COLUMN) <= run_date), run_date)
        )
    elif mode == APPEND:
        history.top_up(df, run_date, {LOADED_ON: lit(run_date)})
    else:
        raise ValueError(f"mode must be {OVERWRITE!r} or {APPEND!r}, not {mode!r}")


def reload_day(df: DataFrame, history: HistoryTable, day: date, run_date: date) -> None:
    """Overwrite one date partition from the source. It is left unchanged if the source has no rows for it."""
    history.replace_days(
        _with_load_date(df.filter(col(PARTITION_COLUMN) == day), run_date)
    )


def backfill(updates: DataFrame, history: HistoryTable, run_date: date) -> None:
    """Insert updates into their date partitions regardless of age, skipping those already stored."""
    history.insert_missing(
        _with_load_date(with_publication_partition(updates), run_date), UPDATE_ID
    )


def open_current_cases(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, CURRENT_CASE_SCHEMA, [CASE_ID], bucketed=True)


def seed_current_cases(cases: DataFrame, table: KeyedTable) -> None:
    """Initialise the table from the case file, deduplicated by case ID. Do nothing if it is already initialised."""
    if table.last_batch() >= 0:
        return
    deduplicate = partial(first_per_key, keys=[CASE_ID])
    num_buckets = estimate_sort_partitions(cases)
    # Repartition to match the snapshot's buckets, avoiding a second shuffle on write.
    repartitioned_df = reduce_hot_key_rows(cases, CASE_ID, deduplicate).repartition(
        num_buckets, CASE_ID
    )
    null_version_columns = {
        name: lit(None).cast(UPDATE_SCHEMA[name].dataType)
        for name in (UPDATE_ID, PUBLISHED_ON)
    }
    table.upsert(
        deduplicate(repartitioned_df).withColumns(null_version_columns),
        batch=0,
        buckets=num_buckets,
    )


def merge_updates(updates: DataFrame, table: KeyedTable) -> None:
    """Upsert updates that are newer than the stored version, ignoring stale and duplicate ones.

    Stored versions are first pruned to the batch's case IDs, which limits the shuffle for small batches.
    """
    # Stored versions increase monotonically per case, so comparing with all of them equals comparing with the latest.
    versioned_df = prune_to_keys(
        table.read_unresolved().dropna(subset=[UPDATE_ID]), updates, CASE_ID
    )
    stored_versions = versioned_df.select(
        col(CASE_ID).alias("stored_id"), versions.version().alias("stored_version")
    )
    # Repartition this narrow projection; otherwise Spark reshuffles the whole batch to match the snapshot's buckets.
    stored_versions = stored_versions.repartition("stored_id")
    is_stale = (col(CASE_ID) == col("stored_id")) & (
        versions.version() <= col("stored_version")
    )
    repartitioned_df = reduce_hot_key_rows(
        updates, CASE_ID, versions.newest_versions
    ).repartition(CASE_ID)
    table.upsert(
        versions.newest_versions(repartitioned_df).join(
            stored_versions.hint("merge"), is_stale, "left_anti"
        )
    )
