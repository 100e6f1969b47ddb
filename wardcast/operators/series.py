"""Totals by location, and daily and cumulative time series for the locations with the most cases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from wardcast.operators.crosstabs import explode_padded_cells
from wardcast.schema import DEATH_DATE, HOSPITALISED, OUTCOME, SYMPTOM_DATE

CASE_AND_DEATH_DATES = {"cases": SYMPTOM_DATE, "deaths": DEATH_DATE}


def count_cases_and_deaths(cases_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return case, hospitalisation and death counts and the death rate per group."""
    return (
        cases_df.groupBy(*by)
        .agg(
            count("*").alias("n_cases"),
            count_if(col(OUTCOME) == HOSPITALISED).alias("n_hospitalised"),
            count(DEATH_DATE).alias("n_deaths"),
        )
        .withColumn("death_rate", col("n_deaths") / col("n_cases"))
    )


def get_top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column | str],
    top_n: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``top_n`` rows per group, with their rank in ``place``. Tasks apply the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= top_n)


def get_top_groups(
    cases_df: DataFrame, keys: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the groups with the most cases, breaking ties by ascending key and ignoring null keys."""
    counts_df = (
        cases_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_cases"))
    )
    return get_top_n_per_group(counts_df, [desc("n_cases"), *keys], top_n).select(
        "place", *keys, "n_cases"
    )


def unpivot_dates(cases_df: DataFrame, date_cols: Mapping[str, str]) -> DataFrame:
    """Unpivot the date columns into one row per case and ``series``, with the date in ``fecha``."""
    structs = [
        struct(lit(name).alias("series"), col(date_col).alias("fecha"))
        for name, date_col in date_cols.items()
    ]
    return cases_df.select("*", inline(array(*structs)))


def build_top_series(
    cases_df: DataFrame,
    entity_col: str,
    date_col: str,
    top_n: int = 10,
    within: Sequence[str] = (),
    rank_by: Literal["all_rows", "dated_rows"] = "all_rows",
) -> DataFrame:
    """Build daily and cumulative counts for the top entities over the union of their dates.

    ``all_rows`` ranks entities by total case count; ``dated_rows`` counts only cases with a non-null
    ``date_col``, so that a series of deaths shows the locations with the most deaths.

    Each entity's daily counts are collected alongside its total into an array bounded by the number
    of dates. This lets a single scan produce the ranking, date spine and series without a join.
    """
    if rank_by not in ("all_rows", "dated_rows"):
        raise ValueError(f"unknown ranking {rank_by!r}")
    filtered_df = cases_df.dropna(
        subset=[entity_col, date_col] if rank_by == "dated_rows" else [entity_col]
    )
    daily_count = when(col("fecha").isNotNull(), struct("fecha", "n"))
    entity_counts_df = (
        filtered_df.groupBy(*within, entity_col, col(date_col).alias("fecha"))
        .agg(count("*").alias("n"))
        .groupBy(*within, entity_col)
        .agg(F.sum("n").alias("total"), collect_list(daily_count).alias("days"))
    )
    date_spine = array_distinct(
        flatten(collect_list("days.fecha").over(Window.partitionBy(*within)))
    )
    cumulative_window = Window.partitionBy(*within, entity_col).orderBy("fecha")
    return (
        get_top_n_per_group(
            entity_counts_df, [desc("total"), entity_col], top_n, within
        )
        .withColumn("calendar", date_spine)
        .select(
            *within,
            entity_col,
            "place",
            explode_padded_cells("days", "calendar", "fecha"),
        )
        .select(
            *within,
            entity_col,
            "fecha",
            "place",
            "n",
            F.sum("n").over(cumulative_window).alias("cumulative"),
        )
    )


def pivot_by_rank(
    series_df: DataFrame,
    entity_col: str,
    top_n: int,
    legend: str,
    measure: str = "cumulative",
) -> DataFrame:
    """Pivot a top-N series to one row per date, with the entities in rank order and a ``top_<rank>`` column for each."""
    rank_exprs = [
        expr(f"max(if(place = {rank}, {measure}, NULL)) AS top_{rank}")
        for rank in range(1, top_n + 1)
    ]
    ranked_entities = sort_array(collect_list(struct("place", entity_col)))[entity_col]
    return series_df.groupBy("fecha").agg(ranked_entities.alias(legend), *rank_exprs)


def pivot_by_name(
    series_df: DataFrame, entity_col: str, entities: Sequence[str], measure: str
) -> DataFrame:
    """Pivot a top-N series to one row per date and one column per given entity, sorted by date.

    Spark cannot write column names that are empty or differ only in case, so these get underscores appended.
    """
    used_names, pivot_exprs = {"", "fecha"}, []
    for entity in entities:
        name = entity
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        pivot_exprs.append(
            F.max(when(col(entity_col) == entity, col(measure))).alias(name)
        )
    pivoted_df = (
        series_df.groupBy("fecha").agg(*pivot_exprs)
        if pivot_exprs
        else series_df.select("fecha")
    )
    # The row count is bounded by the number of dates, and a single output file preserves the sort order.
    return pivoted_df.repartition(1).sortWithinPartitions("fecha")


def count_daily_cases_and_deaths(cases_df: DataFrame, entity_col: str) -> DataFrame:
    """Count cases by symptom date and deaths by death date, per entity. Supports streaming DataFrames."""
    return (
        unpivot_dates(cases_df, CASE_AND_DEATH_DATES)
        .dropna(subset=[entity_col, "fecha"])
        .groupBy(entity_col, "fecha")
        .agg(
            *(
                count_if(col("series") == name).alias(f"n_{name}")
                for name in CASE_AND_DEATH_DATES
            )
        )
    )


def with_running_totals(daily_df: DataFrame, entity_col: str) -> DataFrame:
    """Add cumulative case and death counts to the result of :func:`count_daily_cases_and_deaths`."""
    cumulative_window = Window.partitionBy(entity_col).orderBy("fecha")
    return daily_df.withColumns(
        {
            f"cumulative_{name}": F.sum(f"n_{name}").over(cumulative_window)
            for name in CASE_AND_DEATH_DATES
        }
    )
