"""Study cohort selection and attrition reporting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from wardcast.functions import sql
from wardcast.functions.arithmetic import sum_where
from wardcast.operators.joins import join_dimension
from wardcast.schema import POSITIVE_RESULT, RESULT
from wardcast.spec import HOSPITALISATION, StudySpec


def is_positive() -> Column:
    """Return whether the test result equals ``POSITIVE_RESULT``; false for null results."""
    return col(RESULT).eqNullSafe(POSITIVE_RESULT)


def is_complete(columns: Sequence[str]) -> Column:
    return expr(sql.all_not_null(columns))


def positives(cases_df: DataFrame) -> DataFrame:
    return cases_df.filter(is_positive())


def select_cohort(cases_df: DataFrame, spec: StudySpec = HOSPITALISATION) -> DataFrame:
    """Select positive cases with no nulls in the outcome or covariates. Duplicate rows are preserved."""
    return cases_df.filter(is_positive() & is_complete(spec.columns))


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a temporary SQL view and return a DataFrame that reads from the view."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(f"SELECT * FROM {sql.name(view_name)}")


def attrition(tally_df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return one row counting the cases that are not positive, removed for nulls, or in the cohort."""
    positive = is_positive()
    complete = is_complete(required_columns)
    return tally_df.agg(
        sum_where("n", lit(True)).alias("n_rows"),
        sum_where("n", ~positive).alias("n_not_positive"),
        sum_where("n", positive & ~complete).alias("n_removed"),
        sum_where("n", positive & complete).alias("n_cohort"),
    ).withColumn("removed_share", expr("try_divide(n_removed, n_removed + n_cohort)"))


def filter_by_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Filter ``column`` by a short list of values. The predicate is pushed down to the scan; nulls never match."""
    return df.filter(col(column).isin(list(values)))


def match_value_lists(
    df: DataFrame, column: str, lists_df: DataFrame, member: str
) -> DataFrame:
    """Return each row once per ``list_name`` that contains its value, ignoring duplicate list entries."""
    members_df = (
        lists_df.select("list_name", col(member).alias(column)).dropna().distinct()
    )
    return join_dimension(df, members_df, [column])
