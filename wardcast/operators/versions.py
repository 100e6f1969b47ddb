"""Case versioning: apply updates from the daily feed on top of the base case file."""

from __future__ import annotations

import math
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_sub,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    percentile,
    struct,
    unix_date,
    when,
)

from wardcast.operators.cohort import is_positive
from wardcast.operators.joins import first_per_key
from wardcast.schema import (
    CASE_ID,
    DEATH_DATE,
    PUBLISHED_ON,
    RECEIVED_AT,
    STATE,
    UPDATE_ID,
)

# 2 ** 14 registers give distinct counts a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def version() -> Column:
    """Return the sort key for a case's versions. Case file rows have neither field and sort before any update."""
    return struct(PUBLISHED_ON, UPDATE_ID)


def received_date() -> Column:
    return col(RECEIVED_AT).cast("date")


def is_late() -> Column:
    """Return a predicate for updates received after their publication date."""
    return received_date() > col(PUBLISHED_ON)


def get_latest_publication_date(
    updates_df: DataFrame, days_back: int = 0
) -> date | None:
    """Return the latest publication date minus ``days_back`` days, or None if there are no updates."""
    return updates_df.agg(date_sub(F.max(PUBLISHED_ON), days_back)).first()[0]


def filter_as_of(updates_df: DataFrame, as_of_date: date | None) -> DataFrame:
    """Return the updates both published and received on or before ``as_of_date``."""
    return updates_df.filter(
        (col(PUBLISHED_ON) <= lit(as_of_date)) & (received_date() <= lit(as_of_date))
    )


def split_into_arrival_batches(
    updates_df: DataFrame, max_batches: int
) -> list[DataFrame]:
    """Split the updates into at most ``max_batches`` batches of roughly equal size, in order of arrival."""
    arrival_day = unix_date(received_date())
    quantiles = [i / max_batches for i in range(1, max_batches + 1)]
    daily_counts_df = updates_df.groupBy(arrival_day.alias("day")).count()
    cutoff_days = (
        daily_counts_df.agg(percentile("day", quantiles, col("count"))).first()[0] or []
    )
    bounds = [-math.inf, *sorted(set(map(math.floor, cutoff_days)))]
    return [
        updates_df.filter((arrival_day > lower) & (arrival_day <= upper))
        for lower, upper in pairwise(bounds)
    ]


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each case by publication date, breaking ties by highest update id."""
    return first_per_key(versions, [CASE_ID], [desc(PUBLISHED_ON), desc(UPDATE_ID)])


def get_current_versions(cases_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each case's latest update, including null values, falling back to its case file row."""
    return newest_versions(cases_df.unionByName(updates_df, allowMissingColumns=True))


def compute_published_totals(cases_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute each state's positive case and death totals as of every publication date.

    To avoid rebuilding the case table for each date, a version is added to its state's totals when
    it is published and subtracted when it is superseded. Running sums of these deltas give the
    totals for every date in one pass.
    """
    state_if_positive = when(is_positive(), col(STATE)).alias("entidad")
    died = col(DEATH_DATE).isNotNull().cast("long").alias("died")
    base_df = cases_df.select(CASE_ID, state_if_positive, died).filter(
        "entidad IS NOT NULL"
    )
    published_df = updates_df.select(
        CASE_ID, col(PUBLISHED_ON).alias("since"), UPDATE_ID, state_if_positive, died
    )
    first_revisions_df = updates_df.groupBy(CASE_ID).agg(
        F.min(PUBLISHED_ON).alias("until")
    )
    originals_df = first_per_key(base_df, [CASE_ID]).join(
        first_revisions_df.hint("merge"), CASE_ID, "left"
    )
    # Only the last version of each day takes effect, so a case's window holds at most one row per date.
    revisions_df = first_per_key(
        published_df, [CASE_ID, "since"], [desc(UPDATE_ID)]
    ).withColumn(
        "until", lead("since").over(Window.partitionBy(CASE_ID).orderBy("since"))
    )

    deltas_df = (
        revisions_df.filter("entidad IS NOT NULL")
        .unionByName(originals_df, allowMissingColumns=True)
        .selectExpr("entidad", "died", "stack(2, since, 1, until, -1) AS (fecha, sign)")
        .filter("sign = 1 OR fecha IS NOT NULL")
        .groupBy("entidad", "fecha")
        .agg(F.sum("sign").alias("positives"), expr("sum(sign * died) AS deaths"))
    )
    publication_dates = (
        updates_df.select(PUBLISHED_ON)
        .distinct()
        .agg(collect_list(PUBLISHED_ON))
        .scalar()
    )
    zero_deltas_sql = "transform(array_except(days, cells.fecha), day -> (day AS fecha, 0L AS positives, 0L AS deaths))"
    # Case file rows have a null date; nulls sort first, so they initialise each state's running totals.
    cumulative_window = Window.partitionBy("entidad").orderBy("fecha")
    return (
        deltas_df.groupBy("entidad")
        .agg(collect_list(struct("fecha", "positives", "deaths")).alias("cells"))
        .withColumn("days", publication_dates)
        .selectExpr("entidad", f"inline(concat(cells, {zero_deltas_sql}))")
        .select(
            "fecha",
            "entidad",
            F.sum("positives").over(cumulative_window).alias("n_positive"),
            F.sum("deaths").over(cumulative_window).alias("n_deaths"),
        )
        .filter("fecha IS NOT NULL AND n_positive > 0")
    )


def estimate_distinct_cases(updates_df: DataFrame) -> DataFrame:
    """Return the row count and approximate daily and cumulative distinct case counts per publication date.

    Each day is summarised by a HyperLogLog sketch; merging the daily sketches gives the cumulative
    count without shuffling any case ids.
    """
    daily_df = updates_df.groupBy(col(PUBLISHED_ON).alias("fecha")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(CASE_ID, _SKETCH_PRECISION).alias("cases"),
    )
    cumulative_sketch = hll_union_agg("cases").over(Window.orderBy("fecha"))
    return daily_df.select(
        "fecha",
        "n_rows",
        hll_sketch_estimate("cases").alias("cases_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("cases_to_date"),
    )
