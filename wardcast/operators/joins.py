"""Skew-aware joins for data where a single key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from wardcast.runtime import materialise

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_KEYS = 4_000_000
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
NUM_SALT_BUCKETS = 32

_SAMPLED_ROWS_PER_HOT_KEY = 100


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``, or an arbitrary row if no order is given.

    Spark also applies the limit before the shuffle, so each task writes at most one row per key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order or keys))
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def join_dimension(
    rows: DataFrame,
    dim_df: DataFrame,
    keys: list[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join with a dimension table that is expected to be small, on keys that may be heavily skewed.

    The table's size is estimated first. If it is too large to broadcast, a salted join spreads each
    key across several tasks instead.
    """
    dim_df = materialise(dim_df)
    size_bytes = dim_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= max_broadcast_bytes:
        return rows.join(broadcast(dim_df), keys)
    # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
    salted_df = rows.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    replicated_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the most frequent keys with at least ``min_rows`` rows, estimated from a sample. May include null."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys_df = counts_df.filter(col("count") >= min_rows * fraction).orderBy(
        desc("count")
    )
    return [row[key] for row in hot_keys_df.limit(MAX_HOT_KEYS).collect()]


def reduce_hot_key_rows(
    rows: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``reduce_fn`` only to rows with hot keys, to avoid skewed tasks in a later shuffle by key.

    Reducing all rows before a shuffle makes each task sort its whole split, which is many times its size on disk.
    """
    hot_keys = find_hot_keys(rows, key, hot_key_rows)
    if not hot_keys:
        return rows
    is_hot = _is_hot_key(key, hot_keys)
    return rows.filter(~is_hot).unionByName(reduce_fn(rows.filter(is_hot)))


def left_join_skewed(
    rows: DataFrame, right_df: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left join with a large table whose rows per key are duplicates, deduplicating it to prevent fan-out.

    Hot keys bypass the shuffle: their right-side rows, one per key, are broadcast. The choice of hot
    keys affects only the join strategy, never the result.
    """

    def join_subset(condition: Column, strategy: str) -> DataFrame:
        return rows.filter(condition).join(
            first_per_key(right_df.filter(condition), [key]).hint(strategy), key, "left"
        )

    # Without a hint, Spark estimates the table's size from its compressed files and may broadcast all of it.
    hot_keys = find_hot_keys(rows, key, hot_key_rows)
    if not hot_keys:
        return join_subset(lit(True), "merge")
    is_hot = _is_hot_key(key, hot_keys)
    return join_subset(~is_hot, "merge").unionByName(join_subset(is_hot, "broadcast"))


def measured_keys(
    rows: DataFrame, keys: Sequence[str], max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Select the right-side keys of a semi or anti join, hinting broadcast if small enough, else sort-merge."""
    keys_df = rows.select(*keys)
    return keys_df.hint(
        "broadcast" if _is_broadcastable(keys_df, max_broadcast_keys) else "merge"
    )


def prune_to_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Pre-filter ``df`` to the keys in ``keys_df`` for a later join, if they are small enough to broadcast."""
    if not _is_broadcastable(keys_df.select(key), max_broadcast_keys):
        return df
    return df.join(broadcast(keys_df.select(key)), key, "left_semi")


def _is_hot_key(key: str, hot_keys: list) -> Column:
    return col(key).isNull() | col(key).isin(
        [value for value in hot_keys if value is not None]
    )


def _is_broadcastable(keys: DataFrame, max_rows: int) -> bool:
    """Return whether the row count and the total size of variable-width columns are within broadcast limits."""
    byte_lengths = [
        octet_length(name)
        for name, dtype in keys.dtypes
        if dtype in ("string", "binary")
    ]
    n_rows, *n_bytes = keys.agg(count("*"), *map(F.sum, byte_lengths)).first()
    return n_rows <= max_rows and sum(filter(None, n_bytes)) <= MAX_BROADCAST_BYTES
