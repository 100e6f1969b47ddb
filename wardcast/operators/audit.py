"""Data-quality tables: missing values, inconsistent spellings and mismatches between two sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from wardcast.functions import sql
from wardcast.operators.cohort import is_positive
from wardcast.operators.joins import left_join_skewed, prune_to_keys
from wardcast.operators.tallies import aggregate_per_column, aggregate_per_value
from wardcast.runtime import materialise


def count_nulls(cases_df: DataFrame) -> DataFrame:
    """Count nulls per column, for all cases and for positive cases."""

    def build_agg_exprs(column: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "n_positive": "count_if(_positive)",
            "n_null_positive": f"count_if(_positive AND {column} IS NULL)",
        }

    return aggregate_per_column(
        cases_df.withColumn("_positive", is_positive()),
        cases_df.columns,
        build_agg_exprs,
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct value of each column, including null."""
    return aggregate_per_value(df, columns, [count("*").alias("n")])


def reconcile(records_df: DataFrame, case_file_df: DataFrame, key: str) -> DataFrame:
    """Join fetched records to the case file on ``key`` and count matches and mismatches per column."""
    columns = [column for column in case_file_df.columns if column != key]
    records_df = materialise(records_df.select(key, *columns))
    reference_df = prune_to_keys(case_file_df, records_df, key).selectExpr(
        sql.name(key), f"struct({', '.join(map(sql.name, columns))}) AS _filed"
    )

    def build_agg_exprs(column: str) -> dict[str, str]:
        return {
            "n_equal": f"count_if(_filed IS NOT NULL AND {column} <=> _filed.{column})",
            "n_different": f"count_if({column} != _filed.{column})",
            "n_only_api": f"count_if(_filed IS NOT NULL AND {column} IS NOT NULL AND _filed.{column} IS NULL)",
            "n_only_file": f"count_if({column} IS NULL AND _filed.{column} IS NOT NULL)",
            "n_unmatched": "count_if(_filed IS NULL)",
        }

    return aggregate_per_column(
        left_join_skewed(records_df, reference_df, key), columns, build_agg_exprs
    )
