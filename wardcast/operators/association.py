"""Association tests between covariates and the outcome: chi-square and ANOVA.

Spark aggregates the cases to one statistic per test; only those aggregates are collected to the
driver to compute p-values.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from wardcast.functions.distributions import chi_square_tail, f_tail
from wardcast.operators.series import get_top_n_per_group
from wardcast.operators.tallies import aggregate_per_value, totals
from wardcast.runtime import create_small_df

SIGNIFICANCE_LEVEL = 0.05


class AnovaResult(NamedTuple):
    """Case count and mean per label, with the F statistic and p-value when the test is defined."""

    n_0: int
    n_1: int
    mean_0: float | None
    mean_1: float | None
    f_statistic: float | None = None
    p_value: float | None = None


def compute_chi_square_by_value(
    tally_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson's chi-square against the outcome per column and value, without continuity correction.

    ``contribution`` is the value's term in its column's statistic, and ``statistic`` tests the
    value's own 0/1 indicator. ``is_encoded`` is false for null and for the least frequent value, which
    encoding drops. ``labels`` is the number of distinct labels. Supports high-cardinality columns.
    """
    value_counts_df = aggregate_per_value(tally_df, columns, totals())
    rarest_value = expr("max(if(value IS NULL, NULL, struct(-n, value))).value")
    marginals_df = value_counts_df.groupBy("column_name").agg(
        F.sum("n").cast("double").alias("all_n"),
        F.sum("events").cast("double").alias("all_events"),
        rarest_value.alias("rarest"),
    )
    numerator = "power(events * all_n - n * all_events, 2)"
    denominator = "n * all_events * (all_n - all_events)"
    # The marginal totals have one row per tested column, so they are safe to broadcast.
    return value_counts_df.join(broadcast(marginals_df), "column_name").selectExpr(
        *value_counts_df.columns,
        "coalesce(value, rarest) != rarest AS is_encoded",
        "if(all_events IN (0, all_n), 1, 2) AS labels",
        f"coalesce(try_divide({numerator}, {denominator}), 0) AS contribution",
        f"coalesce(try_divide(all_n * {numerator}, (all_n - n) * {denominator}), 0) AS statistic",
    )


def compute_chi_square_by_column(
    tally_df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, int]]:
    """Return each column's chi-square statistic and degrees of freedom, treating distinct values as categories."""
    stats_df = (
        compute_chi_square_by_value(tally_df, columns)
        .groupBy("column_name")
        .agg(F.sum("contribution"), expr("(count(*) - 1) * (max(labels) - 1)"))
    )
    return {column: (statistic, dof) for column, statistic, dof in stats_df.collect()}


def run_chi_square_tests(
    tally_df: DataFrame, columns: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test each column for independence from the outcome."""
    results = []
    for column, (statistic, dof) in compute_chi_square_by_column(
        tally_df, columns
    ).items():
        p_value = chi_square_tail(statistic, dof)
        results.append((column, statistic, dof, round(p_value, 6), p_value < alpha))
    schema = "column_name string, statistic double, dof int, p_value double, significant boolean"
    return create_small_df(tally_df.sparkSession, results, schema)


def select_top_indicators(
    tally_df: DataFrame, columns: Sequence[str], top_n: int = 50
) -> DataFrame:
    """Select the ``top_n`` ``column=value`` indicators by chi-square statistic, from any number of candidates."""
    candidates_df = compute_chi_square_by_value(tally_df, columns).filter("is_encoded")
    features_df = candidates_df.selectExpr(
        "concat(column_name, '=', value) AS feature", "n AS n_with", "statistic"
    )
    order = [F.round("statistic", 6).desc(), "feature"]
    return get_top_n_per_group(features_df, order, top_n).select(
        "feature", "place", "n_with", "statistic"
    )


def anova(tally_df: DataFrame, column: str) -> AnovaResult:
    """Run a one-way ANOVA comparing the mean of a numeric column between the two labels.

    Unlike a chi-square test over about a hundred distinct ages, this accounts for the order of the values.
    The test is undefined if a label is absent or the column has zero variance within both labels.
    """
    moments = [
        _moments(column, weight) for weight in (col("n") - col("events"), col("events"))
    ]
    (n_0, mean_0, sum_sq_0), (n_1, mean_1, sum_sq_1) = (
        tally_df.dropna(subset=[column]).agg(*moments).first()
    )
    if not (n_0 and n_1 and sum_sq_0 + sum_sq_1 > 0):
        return AnovaResult(n_0, n_1, mean_0, mean_1)
    dof = n_0 + n_1 - 2
    sum_sq_between = n_0 * n_1 / (n_0 + n_1) * (mean_1 - mean_0) ** 2
    statistic = sum_sq_between / ((sum_sq_0 + sum_sq_1) / dof)
    return AnovaResult(n_0, n_1, mean_0, mean_1, statistic, f_tail(statistic, dof))


def _moments(column: str, weight: Column) -> Column:
    """Aggregate the weighted count, mean and sum of squared deviations (exactly 0 if values do not vary)."""
    value = when(weight > 0, col(column).cast("double"))
    count = F.sum(weight)
    weighted_sum = F.sum(weight * value)
    mean = try_divide(weighted_sum, count)
    sum_sq = when(
        F.min(value) < F.max(value), F.sum(weight * value * value) - weighted_sum * mean
    )
    return struct(coalesce(count, lit(0)), mean, sum_sq.otherwise(0.0))


def build_anova_table(
    tally_df: DataFrame, column: str, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return the :func:`anova` result as a single-row DataFrame with a significance flag."""
    result = anova(tally_df, column)
    significance = (
        (None, False)
        if result.p_value is None
        else (round(result.p_value, 6), result.p_value < alpha)
    )
    schema = "n_0 bigint, n_1 bigint, mean_0 double, mean_1 double, f_statistic double, p_value double, selected boolean"
    return create_small_df(
        tally_df.sparkSession, [(*result[:-1], *significance)], schema
    )
