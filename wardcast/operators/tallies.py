"""Tallies: DataFrames in which each row represents ``n`` cases, ``events`` of which had the outcome.

Profiles, statistical tests, model fits and metrics all take tallies. They therefore give the same
results on raw and pre-aggregated rows, and a job can scan its input once and build every report from
the aggregated counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit

from wardcast.functions import sql
from wardcast.spec import HOSPITALISATION, StudySpec


def as_tally(df: DataFrame, spec: StudySpec = HOSPITALISATION) -> DataFrame:
    """Convert case rows to a tally, with ``n`` set to 1 and ``events`` set to the label."""
    return df.withColumns(
        {"n": lit(1).cast("long"), "events": spec.label().cast("long")}
    )


def totals() -> list[Column]:
    """Return aggregate expressions that sum ``n`` and ``events``."""
    return [expr("sum(n) AS n"), expr("sum(events) AS events")]


def aggregate_tally(tally_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the tally by the given keys. Map-side aggregation prevents hot keys from causing skew."""
    return tally_df.groupBy(*keys).agg(*totals())


def mean(column: str) -> Column:
    """Return an aggregate expression for the mean of a column, weighted by ``n``."""
    return (F.sum(col(column) * col("n")) / F.sum("n")).alias(f"mean_{column}")


def aggregate_per_value(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Compute the aggregates for every distinct ``value`` of each column in a single scan.

    Values are compared as strings, and nulls form their own group.
    """
    names_sql = sql.array(map(sql.text, columns), "string")
    values_sql = sql.array(map(sql.as_text, columns), "string")
    # A column's position is cheaper to hash than its name, so the name is looked up afterwards.
    return (
        df.selectExpr("*", f"posexplode({values_sql}) AS (_position, _value)")
        .groupBy("_position", "_value", *by)
        .agg(*aggregates)
        .selectExpr(
            f"{names_sql}[_position] AS {label}",
            "_value AS value",
            "* EXCEPT (_position, _value)",
        )
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_measures: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Compute the same aggregates for each column, returning one row per group and column.

    ``build_measures`` maps a quoted column name to named SQL aggregates. All are computed in one
    aggregation and then unpivoted, so every column gets a row even if nothing was counted.
    """

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{aggregate} AS {alias}"
            for alias, aggregate in build_measures(sql.name(column)).items()
        )
        return f"struct({sql.text(column)} AS {label}, {', '.join(fields)})"

    aggregated_df = df.groupBy(*by).agg(
        expr(f"array({', '.join(map(build_struct_sql, columns))})").alias("_entries")
    )
    return aggregated_df.select(*by, inline("_entries"))
