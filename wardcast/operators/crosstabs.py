"""Frequency tables and crosstabs of categorical columns against the outcome class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bround,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from wardcast.functions.arithmetic import sum_where
from wardcast.operators.tallies import mean, aggregate_per_value
from wardcast.schema import AGE, AMBULATORY, HOSPITALISED, OUTCOME

MISSING_KEY = "null"


def class_counts() -> list[Column]:
    """Return aggregates for a tally's total case count and the count in each outcome class."""
    return [
        F.sum("n").alias("n"),
        sum_where("n", col(OUTCOME) == HOSPITALISED).alias("n_hospitalised"),
        sum_where("n", col(OUTCOME) == AMBULATORY).alias("n_ambulatory"),
    ]


def class_balance(tally_df: DataFrame) -> DataFrame:
    """Compute the count, share and mean age of each outcome class, and the class balancing ratio."""

    def grand_total(count_column: str) -> Column:
        return F.sum(count_column).over(Window.partitionBy())

    balancing_ratio = try_divide(
        grand_total("n_ambulatory"),
        grand_total("n_ambulatory") + grand_total("n_hospitalised"),
    )
    return (
        tally_df.groupBy(OUTCOME)
        .agg(*class_counts(), mean(AGE))
        .select(
            OUTCOME,
            "n",
            (col("n") / grand_total("n")).alias("share"),
            "mean_edad",
            bround("mean_edad", 1).alias("mean_edad_rounded"),
            balancing_ratio.alias("balancing_ratio"),
        )
    )


def build_class_crosstabs(tally_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cross-tabulate each column against the two outcome classes. As in a pivot, missing pairs are null."""
    agg_exprs = [
        F.sum(when(col(OUTCOME) == outcome, col("n"))).alias(outcome.lower())
        for outcome in (HOSPITALISED, AMBULATORY)
    ]
    return aggregate_per_value(tally_df, columns, agg_exprs, label="feature").filter(
        "value IS NOT NULL"
    )


def profile_values(tally_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, share, hospitalisation rate and mean age per column value, plus an overall ``all`` row."""
    df = tally_df.withColumn("all", lit("all"))
    return aggregate_per_value(
        df, ("all", *columns), [*class_counts(), mean(AGE)], label="feature"
    ).selectExpr(
        "* EXCEPT (mean_edad)",
        "n / sum(n) OVER (PARTITION BY feature) AS share",
        "n_hospitalised / n AS rate",
        "mean_edad",
    )


def compute_class_shares(tally_df: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    """Compute the percentage of each outcome class per flag and value, for bar charts."""
    counts_df = aggregate_per_value(
        tally_df, flag_columns, [F.sum("n").alias("n")], by=[OUTCOME], label="flag"
    )
    filled_df = fill_empty_cells(counts_df, ("flag", "value"), OUTCOME)
    return filled_df.withColumn("pct", expr("bround(100 * n / total, 1)"))


def build_contingency_table(df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Build a dense contingency table in long format, with string keys and a ``null`` bucket for missing keys."""
    keys = (row_key, column_key)
    string_keys = [
        coalesce(col(key).cast("string"), lit(MISSING_KEY)).alias(key) for key in keys
    ]
    counts_df = df.groupBy(*string_keys).agg(count("*").alias("n"))
    return fill_empty_cells(counts_df, (row_key,), column_key).drop("total")


def fill_empty_cells(
    counts_df: DataFrame, row_keys: Sequence[str], column_key: str
) -> DataFrame:
    """Zero-fill the missing cells of a sparse table of counts ``n`` and add each row's ``total``.

    ``column_key`` must have low cardinality, such as days or outcome classes, because each table row
    is collected into one array. ``row_keys`` may have any cardinality.
    """
    # Referencing n keeps the aggregation identical in both plan branches, so Spark computes it only once.
    column_values = counts_df.filter("n > 0").agg(collect_set(column_key)).scalar()
    return (
        counts_df.groupBy(*row_keys)
        .agg(
            collect_list(struct(column_key, "n")).alias("cells"),
            F.sum("n").alias("total"),
        )
        .withColumn("axis", column_values)
        .select(*row_keys, explode_padded_cells("cells", "axis", column_key), "total")
    )


def explode_padded_cells(cells_column: str, axis_column: str, key: str) -> Column:
    """Explode the cells into ``(key, n)`` rows, adding ``n = 0`` for each key in ``axis_column`` with no cell."""
    missing_keys = array_except(axis_column, col(cells_column)[key])
    zero_cells = transform(
        missing_keys,
        lambda value: struct(value.alias(key), lit(0).cast("long").alias("n")),
    )
    return inline(concat(cells_column, zero_cells))
