"""Salted joins for skewed keys.

Each row is assigned one of 64 salts. During aggregation, a bitmask records the salts each key uses, and the
other side of the join is replicated to only those salts. A rare key therefore needs one copy, while a hot key
is spread over 64 tasks, without sampling or a list of hot keys. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer, expr, lit, pmod, xxhash64

NUM_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    *agg_exprs: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, keeping only groups that satisfy ``having``.

    ``salt_cols`` are hashed to derive the salt and should vary within a group. ``df`` is read twice.
    """
    salted_df = _with_salt(df, salt_cols)
    aggregated_df = salted_df.groupBy(*keys).agg(*agg_exprs, _salt_bitmask())
    if having is not None:
        aggregated_df = aggregated_df.filter(having)
    return salted_df.join(_replicate_per_salt(aggregated_df), [*keys, "_salt"]).drop(
        "_salt"
    )


def salted_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left join to ``right_df``, which can be any size but should have few rows per key. ``left_df`` is read twice."""
    salted_df = _with_salt(left_df, salt_cols)
    matched_df = (
        salted_df.groupBy(*keys)
        .agg(_salt_bitmask())
        .join(right_df.hint("merge"), list(keys))
    )
    return salted_df.join(
        _replicate_per_salt(matched_df), [*keys, "_salt"], "left"
    ).drop("_salt")


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    # Fast path: most keys use a single salt, which is log2 of the bitmask, so they can skip the loop.
    salts = expr(
        "if(_salts > 0 AND bit_count(_salts) = 1, array(int(round(log2(_salts)))),"
        f" filter(sequence(0, {NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1))"
    )
    # Force a sort-merge join. Otherwise Spark may broadcast the salted rows, putting each key back in one task.
    return df.withColumn("_salt", explode_outer(salts)).drop("_salts").hint("merge")
