"""Data drift between the population being scored and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
)

from wardcast.functions.arithmetic import sum_where
from wardcast.operators.tallies import aggregate_per_value
from wardcast.runtime import materialise


def compute_category_drift(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Compute the total variation ``distance`` between current and baseline data per period ``by`` and column.

    The distance is half the sum of absolute differences in value shares, from 0 (identical) to 1 (disjoint).
    It excludes nulls and is null if either side is empty. ``n_null`` counts current rows with a null value,
    and ``n_unseen`` those with a value not in the baseline. Each input is scanned once to build value counts.
    """
    agg_exprs = [count("*").alias("n")]
    has_value = col("value").isNotNull()
    baseline_counts_df = materialise(
        aggregate_per_value(baseline_df, columns, agg_exprs).filter(has_value)
    )
    current_counts_df = materialise(
        aggregate_per_value(current_df, columns, agg_exprs, [by])
    )

    # The baseline totals have one row per column, so they are safe to broadcast.
    baseline_totals_df = baseline_counts_df.groupBy("column_name").agg(
        F.sum("n").alias("n_baseline")
    )
    period_totals_df = current_counts_df.groupBy(by, "column_name").agg(
        sum_where("n", has_value).alias("n_filled")
    )
    joined_df = (
        current_counts_df.join(
            baseline_counts_df.withColumnRenamed("n", "n_known").hint("merge"),
            ["column_name", "value"],
            "left",
        )
        .join(period_totals_df, [by, "column_name"])
        .join(broadcast(baseline_totals_df), "column_name", "left")
    )
    overlap = when(
        col("n_known").isNotNull(), expr("least(n / n_filled, n_known / n_baseline)")
    )
    is_defined = bool_or(has_value & col("n_baseline").isNotNull())
    return joined_df.groupBy(by, "column_name").agg(
        F.sum("n").alias("n_subjects"),
        sum_where("n", ~has_value).alias("n_null"),
        sum_where("n", has_value & col("n_known").isNull()).alias("n_unseen"),
        when(
            is_defined, greatest(1 - coalesce(F.sum(overlap), lit(0.0)), lit(0.0))
        ).alias("distance"),
    )
