"""Covariate patterns: the cohort aggregated to one row of counts per distinct combination of covariates.

These counts are sufficient statistics for a logistic likelihood, so fitting and evaluating on them
is exact. The cohort is scanned once; later passes read a table whose size depends on the cardinality
of the covariates rather than the number of cases. That table still remains distributed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wardcast.functions.arithmetic import sum_where
from wardcast.operators.cohort import is_complete
from wardcast.operators.sampling import (
    TEST,
    TRAIN,
    TRAIN_SHARE,
    case_numbers,
    split_into_draw_blocks,
    is_training_seeded,
    with_split,
)
from wardcast.operators.tallies import aggregate_tally
from wardcast.runtime import materialise
from wardcast.spec import StudySpec

USED = "used"
INCOMPLETE = "incomplete"
REJECTED = "rejected"


def count_patterns(
    df: DataFrame, spec: StudySpec, split_conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the cases (``n``) and ``events`` per covariate pattern and split (``side``).

    ``split_conditions`` maps split names to row filters, which may overlap. By default all rows are training rows.
    """

    def count_split(split: str, condition: Column) -> Column:
        events = count_if(condition & (spec.label() == 1))
        return struct(
            lit(split).alias("side"),
            count_if(condition).alias("n"),
            events.alias("events"),
        )

    counts = [
        count_split(split, condition)
        for split, condition in (split_conditions or {TRAIN: lit(True)}).items()
    ]
    patterns_df = df.groupBy(*spec.covariates).agg(array(*counts).alias("_sides"))
    return materialise(
        patterns_df.select(*spec.covariates, inline("_sides")).filter("n > 0")
    )


def get_row_status_conditions(
    spec: StudySpec, is_rejected: Column | None = None
) -> dict[str, Column]:
    """Return the condition for each row status: used, incomplete (has a null) or rejected on read."""
    rejected = lit(False) if is_rejected is None else is_rejected
    complete = is_complete(spec.columns)
    return {
        USED: ~rejected & complete,
        INCOMPLETE: ~rejected & ~complete,
        REJECTED: rejected,
    }


def count_by_row_status(
    df: DataFrame, spec: StudySpec, status_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the patterns of the used rows and, in the same scan, one all-null pattern for each other status."""
    used_values = (
        when(status_conditions[USED], col(column)).alias(column)
        for column in spec.columns
    )
    status_df = df.select(
        *used_values,
        coalesce(
            *(
                when(condition, status)
                for status, condition in status_conditions.items()
            )
        ).alias("side"),
    )
    return count_patterns(
        status_df, spec, {status: col("side") == status for status in status_conditions}
    )


def summarise_input_counts(counts_df: DataFrame) -> DataFrame:
    """Summarise the output of :func:`count_by_row_status` as one row of total and per-status record counts."""
    status_counts = (
        sum_where("n", col("side") == status).alias(f"n_{status}")
        for status in (REJECTED, INCOMPLETE, USED)
    )
    return counts_df.agg(sum_where("n", lit(True)).alias("n_records"), *status_counts)


def count_holdout_patterns(
    df: DataFrame, spec: StudySpec, is_training: Column
) -> DataFrame:
    """Count the patterns of the training and test splits.

    The split is counted conditionally rather than used as a grouping key, so even if a retried task draws
    different random numbers, each of its rows still reaches the same reducer exactly once.
    """
    split_conditions = {split: col("side") == split for split in (TRAIN, TEST)}
    return count_patterns(with_split(df, is_training), spec, split_conditions)


def split_patterns(
    patterns_df: DataFrame,
    spec: StudySpec,
    seed: int,
    train_fraction: float = TRAIN_SHARE,
) -> DataFrame:
    """Split distinct patterns into training and test counts, assigning each case independently.

    Assignment hashes the seed, the pattern and the case's index within it. Unlike per-row random numbers,
    this gives the same split for the same seed however the input is partitioned.
    """
    tally_df = patterns_df.select(*spec.covariates, "n", "events")
    blocks_df = split_into_draw_blocks(
        tally_df, spec.covariates, "n", seed
    ).repartition("_key", "_first")
    case_indices = case_numbers("n")
    train_indices = F.filter(
        case_indices, lambda index: is_training_seeded("_key", index, train_fraction)
    )

    def count_events_sql(indices_column: str) -> str:
        return f"size(filter({indices_column}, number -> number < events))"

    train_sql = f"'{TRAIN}', size(_training), {count_events_sql('_training')}"
    test_sql = f"'{TEST}', size(_cases) - size(_training), {count_events_sql('_cases')} - {count_events_sql('_training')}"
    assigned_df = blocks_df.withColumns(
        {"_cases": case_indices, "_training": train_indices}
    )
    splits_df = assigned_df.select(
        *spec.covariates,
        expr(f"stack(2, {train_sql}, {test_sql}) AS (side, n, events)"),
    )
    return materialise(
        aggregate_tally(splits_df.filter("n > 0"), *spec.covariates, "side")
    )


def filter_by_split(patterns_df: DataFrame, split: str) -> DataFrame:
    return patterns_df.filter(col("side") == split)
