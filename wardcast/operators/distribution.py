"""Histograms and exact box-plot statistics for a numeric column.

Each operator first aggregates its tally to one row per distinct value, so windows and percentiles
process only a few dozen ages per group, regardless of the number of cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    percentile,
    posexplode,
    try_divide,
    when,
)

from wardcast.functions import sql
from wardcast.functions.arithmetic import floor_to_multiple
from wardcast.operators.crosstabs import class_counts
from wardcast.operators.tallies import as_tally, aggregate_tally, mean
from wardcast.schema import AMBULATORY, HOSPITALISED, OUTCOME

GROUP = "patient_group"
QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5


def with_patient_groups(df: DataFrame) -> DataFrame:
    """Emit each row once for the group ``all`` and again for its outcome class, if known."""
    all_group, outcome = lit("all"), col(OUTCOME)
    groups = when(outcome.isin(HOSPITALISED, AMBULATORY), array(all_group, outcome))
    return df.withColumn(GROUP, explode(groups.otherwise(array(all_group))))


def compute_histogram(
    tally_df: DataFrame,
    column: str,
    by: Sequence[str],
    bins: int = 10,
    limits: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute an equal-width density histogram per group, including empty bins.

    Bins span each group's own range, padded by 0.5 on both sides if it has only one distinct value.
    Passing ``limits`` gives all groups the same bins and excludes out-of-range values. A value on an
    edge falls in the upper bin, and the maximum falls in the last bin.
    """
    value = col(column).cast("double")
    low = col("low")
    high = col("high")
    value_counts_df = aggregate_tally(tally_df, *by, column)
    if limits:
        bounded_df = value_counts_df.filter(value.between(*limits)).withColumns(
            {"low": lit(float(limits[0])), "high": lit(float(limits[1]))}
        )
    else:
        group_window = Window.partitionBy(*by)
        min_value = F.min(value).over(group_window)
        max_value = F.max(value).over(group_window)
        padding = when(min_value == max_value, 0.5).otherwise(0.0)
        bounded_df = value_counts_df.filter(value.isNotNull()).withColumns(
            {"low": min_value - padding, "high": max_value + padding}
        )

    bin_counts = sql.array(
        (f"sum(if(bin_no = {i}, n, 0))" for i in range(bins)), "bigint"
    )
    bin_no, span = col("bin_no"), high - low
    return (
        bounded_df.withColumn(
            "bin_no", least(floor(bins * (value - low) / span), lit(bins - 1))
        )
        .groupBy(*by, "low", "high")
        .agg(F.sum("n").alias("total"), expr(bin_counts).alias("counts"))
        .select("*", posexplode("counts").alias("bin_no", "n"))
        .select(
            *by,
            "bin_no",
            (low + span * bin_no / bins).alias("bin_low"),
            (low + span * (bin_no + 1) / bins).alias("bin_high"),
            "n",
            (col("n") / col("total") / (span / bins)).alias("density"),
        )
    )


def compute_class_histogram(
    tally_df: DataFrame, column: str, width: int = 10, alias: str = "age_from"
) -> DataFrame:
    """Compute a histogram of both outcome classes over shared fixed-width bins, flagging the largest bin."""
    global_window = Window.partitionBy()

    def share_of_total(count_column: str) -> Column:
        return try_divide(count_column, F.sum(count_column).over(global_window))

    return (
        tally_df.groupBy(floor_to_multiple(column, width).alias(alias))
        .agg(*class_counts())
        .withColumns(
            {
                "share_hospitalised": share_of_total("n_hospitalised"),
                "share_ambulatory": share_of_total("n_ambulatory"),
                "is_largest": col("n") == F.max("n").over(global_window),
            }
        )
    )


def _with_fences(tally_df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group and distinct value, adding the group's exact quartiles and IQR fences."""
    quartiles = percentile(column, list(QUARTILES), col("n")).over(
        Window.partitionBy(*by)
    )
    return (
        aggregate_tally(tally_df.dropna(subset=[column]), *by, column)
        .withColumn("quartiles", quartiles)
        .selectExpr(
            "*", "quartiles[0] AS q1", "quartiles[1] AS median", "quartiles[2] AS q3"
        )
        .selectExpr(
            "*",
            f"q1 - {sql.number(IQR_MULTIPLIER)} * (q3 - q1) AS fence_low",
            f"q3 + {sql.number(IQR_MULTIPLIER)} * (q3 - q1) AS fence_high",
        )
    )


def compute_box_stats(tally_df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, interpolated quartiles, whiskers and outlier count per group."""
    value = col(column)
    is_inlier = value.between(col("fence_low"), col("fence_high"))
    return (
        _with_fences(tally_df, column, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            mean(column),
            *(F.max(quartile).alias(quartile) for quartile in ("q1", "median", "q3")),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("n_outliers"),
        )
    )


def find_outliers(cases_df: DataFrame, column: str) -> DataFrame:
    """Return cases outside the overall IQR fences or those of their class, with ``side`` set to low or high."""
    grouped_df = with_patient_groups(cases_df)
    fences_df = _with_fences(as_tally(grouped_df), column, [GROUP]).select(
        GROUP, "fence_low", "fence_high"
    )
    value = col(column)
    side = when(value < col("fence_low"), "low").when(value > col("fence_high"), "high")
    # There are at most three patient groups, so at most three rows are broadcast.
    return (
        grouped_df.join(broadcast(fences_df.distinct()), GROUP)
        .withColumn("side", side)
        .filter("side IS NOT NULL")
        .drop("fence_low", "fence_high")
    )


def compute_nearest_rank_quartiles(
    tally_df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return the smallest values at which each group's cumulative share reaches 25%, 50% and 75%.

    For a low-cardinality column, value counts are smaller than a quantile sketch, merge faster
    across thousands of groups, and are exact.
    """
    window = Window.partitionBy(*by).orderBy(column)
    cumulative_share = F.sum("n").over(window) / F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    quartiles = [
        F.min(when(col("reached") >= prob, col(column))).alias(name)
        for name, prob in zip(("q1", "median", "q3"), QUARTILES, strict=True)
    ]
    return (
        aggregate_tally(tally_df.dropna(subset=[column]), *by, column)
        .withColumn("reached", cumulative_share)
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), *quartiles)
    )
