"""Hospitalisation rates by prior condition, by pair of conditions and over time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, trunc, try_divide

from wardcast.functions import sql
from wardcast.functions.arithmetic import sum_where
from wardcast.operators.tallies import aggregate_tally, aggregate_per_column
from wardcast.runtime import create_small_df
from wardcast.schema import FLAGS, NO, YES


def _conditional_sum_sql(value_col: str, flag: str, flag_value: str) -> str:
    return f"coalesce(sum(if({flag} = {sql.text(flag_value)}, {value_col}, 0)), 0)"


def with_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("rate", try_divide("n_hospitalised", "n_with"))


def condition_rates(
    tally_df: DataFrame, flags: Sequence[str] = FLAGS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the case count, hospitalisation count and hospitalisation rate per group and condition flag."""

    def build_measures(flag: str) -> dict[str, str]:
        return {
            "n_with": _conditional_sum_sql("n", flag, YES),
            "n_hospitalised": _conditional_sum_sql("events", flag, YES),
        }

    return with_rate(
        aggregate_per_column(tally_df, flags, build_measures, by, label="flag")
    )


def rank_by_rate(rates_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the flags in each group by descending rate. Flags with no cases rank last."""
    rank_window = Window.partitionBy(*by).orderBy(desc_nulls_last("rate"), "flag")
    return rates_df.withColumn("rate_rank", row_number().over(rank_window))


def compute_regional_rates(
    tally_df: DataFrame, region_col: str, flags: Sequence[str] = FLAGS
) -> DataFrame:
    """Return ranked rates per region alongside the national rate, which includes cases with a null region."""
    rates_df = condition_rates(tally_df, flags, [region_col])
    flag_window = Window.partitionBy("flag")
    national_rate = try_divide(
        F.sum("n_hospitalised").over(flag_window), F.sum("n_with").over(flag_window)
    )
    regional_df = rates_df.withColumn("national_rate", national_rate).dropna(
        subset=[region_col]
    )
    return rank_by_rate(regional_df, [region_col]).select(
        *rates_df.columns, "rate_rank", "national_rate"
    )


def compute_risk_ratios(
    tally_df: DataFrame, strata: Sequence[str], flags: Sequence[str] = FLAGS
) -> DataFrame:
    """Compute the risk ratio per stratum and flag, comparing cases flagged ``YES`` with those flagged ``NO``."""

    def build_measures(flag: str) -> dict[str, str]:
        n_with = _conditional_sum_sql("n", flag, YES)
        n_without = _conditional_sum_sql("n", flag, NO)
        return {
            "n_with": n_with,
            "n_without": n_without,
            "rate_with": f"try_divide({_conditional_sum_sql('events', flag, YES)}, {n_with})",
            "rate_without": f"try_divide({_conditional_sum_sql('events', flag, NO)}, {n_without})",
        }

    rates_df = aggregate_per_column(
        tally_df, flags, build_measures, strata, label="flag"
    )
    return rates_df.withColumn("risk_ratio", try_divide("rate_with", "rate_without"))


def _assign_flag_bits(flags: Sequence[str]) -> dict[str, int]:
    return {flag: 1 << index for index, flag in enumerate(sorted(flags))}


def encode_condition_bitmask(flags: Sequence[str] = FLAGS) -> Column:
    """Encode a case's conditions as a ``conditions`` bitmask with one bit per flag."""
    terms = (
        f"if({sql.name(flag)} = {sql.text(YES)}, {bit}L, 0L)"
        for flag, bit in _assign_flag_bits(flags).items()
    )
    return F.expr(" + ".join(terms)).alias("conditions")


def decode_condition_bitmask(df: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """Decode the output of :func:`encode_condition_bitmask` into flag columns. Unset flags become null."""
    flag_exprs = {
        flag: f"if((conditions & {bit}) != 0, {sql.text(YES)}, NULL)"
        for flag, bit in _assign_flag_bits(flags).items()
    }
    return df.selectExpr(
        "*", *(f"{expr} AS {sql.name(flag)}" for flag, expr in flag_exprs.items())
    )


def compute_pair_rates(tally_df: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """Compute the hospitalisation rate among cases with both conditions, for every pair of flags.

    Cases are pre-aggregated by condition bitmask, so the flag pairs are matched against at most
    ``2 ** len(flags)`` rows rather than against every case.
    """
    bits = _assign_flag_bits(flags)
    flag_pairs = ", ".join(
        f"struct({sql.text(a)} AS flag_a, {sql.text(b)} AS flag_b, {bits[a] | bits[b]}L AS wanted)"
        for a, b in combinations(bits, 2)
    )
    placeholder_df = create_small_df(
        tally_df.sparkSession, [(0, 0, 0)], "conditions bigint, n bigint, events bigint"
    )
    has_both = F.expr("(conditions & wanted) = wanted")
    return (
        aggregate_tally(tally_df, encode_condition_bitmask(flags))
        .unionByName(placeholder_df)
        .selectExpr("*", f"inline(array({flag_pairs}))")
        .groupBy("flag_a", "flag_b")
        .agg(
            sum_where("n", has_both).alias("n_both"),
            sum_where("events", has_both).alias("n_hospitalised"),
        )
        .withColumn("rate", try_divide("n_hospitalised", "n_both"))
    )


def compute_weekly_rates(
    tally_df: DataFrame, date_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute weekly and cumulative rates per group. Weeks start on Monday; weeks with no cases are omitted."""
    cumulative_window = Window.partitionBy(*by).orderBy("week_start")
    return aggregate_tally(
        tally_df, *by, trunc(date_col, "week").alias("week_start")
    ).select(
        *by,
        "week_start",
        "n",
        col("events").alias("n_hospitalised"),
        (col("events") / col("n")).alias("rate"),
        (
            F.sum("events").over(cumulative_window) / F.sum("n").over(cumulative_window)
        ).alias("cumulative_rate"),
    )
