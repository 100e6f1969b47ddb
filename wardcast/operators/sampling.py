"""Hold-out splits and class weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    rand,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from wardcast.runtime import get_shuffle_parallelism

TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.7
DEFAULT_SEED = 2020

# The keyed split hashes an id by reducing it modulo a prime, which keeps the product within 64 bits,
# and multiplying by Knuth's constant. Changing any of these reassigns cases between train and test.
_KEY_PRIME = 1_000_003
_KEY_MULTIPLIER = 2_654_435_761
_KEY_BUCKETS = 1_000

_DRAWS_PER_BLOCK = 10_000
_DRAW_BUCKETS = 1_000_000


def is_training_random(
    seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_SHARE
) -> Column:
    """Return a predicate that samples each row independently for training. Results depend on partitioning."""
    return rand(seed) < train_fraction


def is_training_seeded(
    key_col: str, case_index: Column | str, train_fraction: float = TRAIN_SHARE
) -> Column:
    """Return a predicate that selects training cases by hashing the seeded key and the case's index within it."""
    return (
        pmod(xxhash64(key_col, case_index), lit(_DRAW_BUCKETS))
        < train_fraction * _DRAW_BUCKETS
    )


def split_into_draw_blocks(
    counts_df: DataFrame, columns: Sequence[str], count_col: str, seed: int
) -> DataFrame:
    """Split each row's cases into blocks, adding a seeded hash of the columns (``_key``) and a start index (``_first``)."""
    hash_key = xxhash64(lit(seed).cast("long"), to_json(struct(*columns)))
    block_starts = sequence(
        lit(0).cast("long"), col(count_col) - 1, lit(_DRAWS_PER_BLOCK)
    )
    return counts_df.select(
        "*", hash_key.alias("_key"), explode(block_starts).alias("_first")
    )


def case_numbers(count_col: str) -> Column:
    """Return the array of case indices for a block from :func:`split_into_draw_blocks`."""
    return sequence("_first", least(col("_first") + _DRAWS_PER_BLOCK, count_col) - 1)


def is_training_by_key(key_col: str, train_fraction: float = TRAIN_SHARE) -> Column:
    """Return a predicate that selects training rows by id hash, which is stable across runs and as data grows."""
    return _key_bucket(key_col) < round(train_fraction * _KEY_BUCKETS)


def assign_fold_by_key(key_col: str, n_folds: int) -> Column:
    """Assign a 1-based fold by id hash, so that duplicates of a case are held out together."""
    if not 2 <= n_folds <= _KEY_BUCKETS:
        raise ValueError(f"there must be 2 to {_KEY_BUCKETS} folds, not {n_folds}")
    return floor(_key_bucket(key_col) * n_folds / _KEY_BUCKETS).cast("int") + 1


def _key_bucket(key_col: str) -> Column:
    return (
        pmod(col(key_col).cast("long"), lit(_KEY_PRIME))
        * _KEY_MULTIPLIER
        % _KEY_BUCKETS
    )


def with_split(df: DataFrame, is_training: Column) -> DataFrame:
    """Mark each row ``train`` or ``test``. Unlike sampling twice, this cannot drop or duplicate rows."""
    return df.withColumn("side", when(is_training, TRAIN).otherwise(TEST))


def with_seeded_split(
    df: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Add a train/test ``side`` column that is deterministic for a given seed, regardless of partitioning.

    Duplicate rows are counted and each is sampled independently, which costs one shuffle. Only the extra
    blocks of heavily duplicated rows are repartitioned, so that no single task has to write them all.
    """
    n_partitions = get_shuffle_parallelism(df.sparkSession)
    blocks_df = split_into_draw_blocks(
        df.groupBy(df.columns).agg(count("*").alias("_copies")),
        df.columns,
        "_copies",
        seed,
    )
    blocks_df = blocks_df.filter("_first = 0").union(
        blocks_df.filter("_first > 0").repartition(n_partitions, "_key", "_first")
    )
    exploded_df = blocks_df.withColumn("_number", explode(case_numbers("_copies")))
    return with_split(
        exploded_df, is_training_seeded("_key", "_number", train_fraction)
    ).drop("_copies", "_key", "_first", "_number")


def with_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Weight each row by the proportion of the opposite class, so that both classes have equal total weight."""
    balancing_ratio = labelled_df.agg(avg(1 - col("label"))).scalar()
    return labelled_df.withColumn("class_weight", balancing_ratio).withColumn(
        "class_weight", expr("if(label = 1, class_weight, 1 - class_weight)")
    )
