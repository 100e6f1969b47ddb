"""Streaming queries that maintain latest case versions, daily counts, rates and confusion matrices.

Spark's state store holds the running aggregates, and each micro-batch upserts only the changed rows.
Watermarks are deliberately omitted: corrections can arrive arbitrarily late and must still be applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, struct, when
from pyspark.sql.types import StructType

from wardcast import files
from wardcast.operators import confusion, rates, series
from wardcast.operators.cohort import is_complete, is_positive, positives
from wardcast.operators.tallies import as_tally
from wardcast.schema import (
    CASE_COLUMNS,
    CASE_ID,
    MODEL_COLUMNS,
    OUTCOME,
    PUBLISHED_ON,
    STATE,
    UPDATE_ID,
)
from wardcast.sinks.keyed import KeyedTable
from wardcast.sinks.versioned import VersionedTable
from wardcast.spec import HOSPITALISATION
from wardcast.streaming.deliveries import deduplicate_stream
from wardcast.streaming.runner import (
    maintain_running_totals,
    run_until_idle,
    build_upsert_writer,
)

_RATES_SCHEMA = "flag string, n_with bigint, n_hospitalised bigint, rate double"


def _upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    location: str,
    table_name: str,
    large_state: bool = False,
) -> DataFrame:
    """Upsert a streaming aggregate's changes into ``location/table_name`` and return the table's contents."""
    spark = aggregate_df.sparkSession
    table = KeyedTable(
        spark, files.join(location, table_name), aggregate_df.schema, keys
    )
    run_until_idle(
        spark,
        build_upsert_writer(aggregate_df, table, location),
        large_state=large_state,
    )
    return table.read()


def _latest_version(columns: Sequence[str]) -> Column:
    """Build an aggregate that selects ``columns`` from the latest update, by publication date then update ID."""
    return F.max(struct(PUBLISHED_ON, UPDATE_ID, *columns)).alias("newest")


def track_current_cases(
    updates: DataFrame, location: str, columns: Sequence[str] = CASE_COLUMNS[1:]
) -> DataFrame:
    """Maintain the latest version and distinct version count for each case.

    Per-case state holds only the latest version and the eight-byte update IDs. Partial aggregation
    collapses duplicates before the shuffle.
    """
    latest_df = (
        updates.groupBy(CASE_ID)
        .agg(
            _latest_version(columns),
            size(collect_set(UPDATE_ID)).cast("long").alias("n_versions"),
        )
        .select(CASE_ID, "newest.*", "n_versions")
        .select(CASE_ID, UPDATE_ID, PUBLISHED_ON, *columns, "n_versions")
    )
    return _upsert_aggregate(
        latest_df, [CASE_ID], location, "current_cases", large_state=True
    )


def track_state_series(cases: DataFrame, location: str) -> DataFrame:
    """Maintain daily positive case and death counts per state, and return them with running totals.

    Only daily counts are stored, since one late-arriving case would change every subsequent running total.
    """
    daily_df = series.count_daily_cases_and_deaths(
        positives(cases).withColumnRenamed(STATE, "entidad"), "entidad"
    )
    return series.with_running_totals(
        _upsert_aggregate(daily_df, ["entidad", "fecha"], location, "daily_counts"),
        "entidad",
    )


def track_daily_confusion(scores: DataFrame, location: str) -> DataFrame:
    """Maintain daily confusion matrix counts per scorer, and return them with accuracy.

    Redelivered scores are deduplicated.
    """
    valid_scores_df = scores.filter(confusion.is_usable_score()).select(
        "score_id",
        "scorer",
        col("scored_at").cast("date").alias("fecha"),
        "score",
        OUTCOME,
    )
    keys = ["scorer", "fecha"]

    def compute_batch_counts(batch_df: DataFrame) -> DataFrame:
        return confusion.compute_confusion_counts(as_tally(batch_df), keys)

    confusion_df = maintain_running_totals(
        deduplicate_stream(valid_scores_df),
        compute_batch_counts,
        keys,
        location,
        "daily_confusion",
        large_state=True,
    )
    return confusion_df.select("*", confusion.accuracy())


def track_condition_rates(updates: DataFrame, location: str) -> DataFrame:
    """Publish hospitalisation rates per condition after each micro-batch, using the latest case versions.

    Each batch updates the last published counts incrementally: it subtracts its cases' previous
    contributions and adds their new ones, so withdrawn and superseded versions are fully retracted.
    Only the version, label and condition bitmask are stored per case. The bitmask is zero while the
    case is outside the cohort.
    """
    spark = updates.sparkSession
    condition_bitmask = when(
        is_positive() & is_complete(MODEL_COLUMNS), rates.encode_condition_bitmask()
    ).otherwise(0)
    versions_df = updates.select(
        CASE_ID,
        PUBLISHED_ON,
        UPDATE_ID,
        condition_bitmask.alias("conditions"),
        HOSPITALISATION.label(),
    )
    latest_df = (
        versions_df.groupBy(CASE_ID)
        .agg(_latest_version(["conditions", "label"]))
        .select(CASE_ID, "newest.*")
    )
    cases_table = KeyedTable(
        spark, files.join(location, "cases"), latest_df.schema, [CASE_ID]
    )
    rates_table = VersionedTable(
        spark, files.join(location, "rates"), StructType.fromDDL(_RATES_SCHEMA)
    )

    def publish_rates(batch_id: int) -> None:
        added_df = _to_signed_counts(cases_table.upserted_by(batch_id), +1)
        retracted_df = _to_signed_counts(cases_table.replaced_by(batch_id), -1)
        delta_df = rates.condition_rates(
            rates.decode_condition_bitmask(added_df.unionByName(retracted_df))
        )
        grouped_by_flag = (
            rates_table.latest(before=batch_id).unionByName(delta_df).groupBy("flag")
        )
        totals_df = grouped_by_flag.agg(
            F.sum("n_with").alias("n_with"),
            F.sum("n_hospitalised").alias("n_hospitalised"),
        )
        rates_table.write(rates.with_rate(totals_df), batch_id)

    run_until_idle(
        spark,
        build_upsert_writer(latest_df, cases_table, location, publish_rates),
        large_state=True,
    )
    if not rates_table.versions():
        return rates.condition_rates(
            rates.decode_condition_bitmask(_to_signed_counts(cases_table.read(), +1))
        )
    return rates_table.latest()


def _to_signed_counts(versions_df: DataFrame, sign: int) -> DataFrame:
    return versions_df.selectExpr(
        "conditions", f"{sign}L AS n", f"{sign}L * label AS events"
    )
