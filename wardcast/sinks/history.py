"""History table stored as plain Parquet and partitioned by day."""

from __future__ import annotations

import json
import math
import secrets
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    floor,
    lit,
    map_from_arrays,
    spark_partition_id,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardcast import files
from wardcast.operators.joins import first_per_key, reduce_hot_key_rows
from wardcast.runtime import SORTED_VALUES_PER_TASK, get_shuffle_parallelism
from wardcast.sources.tables import read_or_empty

PARTITION_COLUMN = "particion"
SHARDS_PER_DAY = 4
STREAM_METADATA_DIR = "_spark_metadata"

# Prefixes of the entries that Spark creates in a partitioned table's directory.
_MANAGED_PREFIXES = (
    f"{PARTITION_COLUMN}=",
    "_SUCCESS",
    "_temporary",
    ".spark-staging-",
)
_COPIES_PER_ROW = 10_000
_NULL_DAY_SENTINEL = -(2**31)
# Approximate per-row sort overhead (header and pointer), expressed as a number of values.
_ROW_OVERHEAD = 4


class ShardPlan(NamedTuple):
    """The number of write tasks and the expression that assigns each row's shard ID."""

    total: int
    number: Column


def repartition_by_day(df: DataFrame, shard_plan: ShardPlan | None = None) -> DataFrame:
    """Repartition so that small days produce few files and large days are written by many tasks.

    Rebalancing uses compressed size, which underestimates heavily duplicated data, so each day is also sharded.
    A ``shard_plan`` is applied exactly and kept as ``_shard``; a join or window on it needs no further shuffle.
    """
    if shard_plan:
        return df.withColumn("_shard", shard_plan.number).repartitionById(
            shard_plan.total, "_shard"
        )
    sharded_df = df.withColumn("_shard", spark_partition_id() % SHARDS_PER_DAY)
    return sharded_df.hint("rebalance", PARTITION_COLUMN, "_shard").drop("_shard")


def _epoch_day() -> Column:
    return coalesce(unix_date(PARTITION_COLUMN), lit(_NULL_DAY_SENTINEL))


def _estimate_day_sizes(df: DataFrame) -> Counter[int]:
    """Estimate each day's sort size as a number of values, including per-row overhead."""
    row_width = len(df.columns) + _ROW_OVERHEAD
    return Counter(
        {day: n * row_width for day, n in df.groupBy(_epoch_day()).count().collect()}
    )


def _plan_shards_by_key(
    spark: SparkSession, day_sizes: Counter[int], key: Column
) -> ShardPlan:
    """Plan equally sized shards by range-partitioning on day, then on the key's hash within each day."""
    total_size = day_sizes.total()
    days = sorted(day_sizes)
    min_shards = min(get_shuffle_parallelism(spark), SHARDS_PER_DAY * len(days))
    num_shards = max(1, min_shards, math.ceil(total_size / SORTED_VALUES_PER_TASK))
    day_spans = [num_shards * day_sizes[day] / total_size for day in days]
    day_offsets = [0.0, *accumulate(day_spans)][:-1]

    def lookup_by_day(values: list[float]) -> Column:
        return map_from_arrays(
            lit(days).cast("array<int>"), lit(values).cast("array<double>")
        )[_epoch_day()]

    hash_fraction = xxhash64(key) / 2.0**64 + 0.5
    return ShardPlan(
        num_shards,
        floor(
            lookup_by_day(day_offsets) + lookup_by_day(day_spans) * hash_fraction
        ).cast("int"),
    )


@dataclass(frozen=True)
class HistoryTable:
    """A table partitioned by the date column ``particion``. All writes are idempotent."""

    spark: SparkSession
    location: str
    schema: StructType

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.location, self.schema)

    def window(self, end: date | None, days: int = 1) -> DataFrame:
        """Read ``days`` calendar days up to and including ``end``. Other partitions are pruned."""
        if days < 1:
            raise ValueError("a window spans at least one day")
        end_date = lit(end).cast("date")
        return self.read().filter(
            col(PARTITION_COLUMN).between(date_sub(end_date, days - 1), end_date)
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table. Raise ``ValueError`` if its directory contains unrelated entries."""
        entries = files.children(self.spark, self.location)
        if unexpected_entries := [
            name for name in entries if not name.startswith(_MANAGED_PREFIXES)
        ]:
            raise ValueError(
                f"{self.location} is not a history table: it holds {unexpected_entries[0]!r}"
            )
        self._writer(df).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(self.location)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.location)

    def insert_missing(self, df: DataFrame, key: str) -> None:
        """Deduplicate by day and key, and append the rows whose key is not yet in their partition.

        Existing files are not modified, and only the partitions present in ``df`` are read.
        Rows are shuffled once: deduplication and the anti-join both run in the write task.
        """
        day_sizes = _estimate_day_sizes(df)
        existing_keys = self._same_days(day_sizes).select(PARTITION_COLUMN, key)
        # Equal keys only produce the same hash if they have the same type.
        typed_key = col(key).cast(self.schema[key].dataType)
        shard_plan = _plan_shards_by_key(
            self.spark, day_sizes + _estimate_day_sizes(existing_keys), typed_key
        )

        def repartition_for_join(side_df: DataFrame) -> DataFrame:
            return repartition_by_day(
                reduce_hot_key_rows(
                    side_df,
                    key,
                    lambda hot_df: first_per_key(hot_df, [PARTITION_COLUMN, key]),
                ),
                shard_plan,
            )

        join_keys = [PARTITION_COLUMN, "_shard", key]
        missing_df = first_per_key(repartition_for_join(df), join_keys).join(
            repartition_for_join(existing_keys).hint("merge"), join_keys, "left_anti"
        )
        self._append(missing_df, balanced=True)

    def top_up(
        self, df: DataFrame, day: date, audit_columns: Mapping[str, Column]
    ) -> None:
        """Append the rows missing from a day's partition, with ``EXCEPT ALL`` semantics. Nothing is deleted.

        ``audit_columns`` are excluded from the comparison and set on the appended rows.
        """
        df = df.filter(col(PARTITION_COLUMN) == day)
        existing_df = self.window(day)
        if not existing_df.isEmpty():
            columns = [name for name in self.schema.names if name not in audit_columns]
            signed_df = df.select(*columns, lit(1).alias("_sign")).union(
                existing_df.select(*columns, lit(-1))
            )
            missing_counts = (
                signed_df.groupBy(columns)
                .agg(F.sum("_sign").alias("_copies"))
                .filter("_copies > 0")
            )
            chunks = missing_counts.selectExpr(
                "*", f"explode(sequence(1, _copies, {_COPIES_PER_ROW})) AS _first"
            )
            replicate_expr = f"explode(sequence(_first, least(_first + {_COPIES_PER_ROW - 1}, _copies))) AS _copy"
            df = chunks.hint("rebalance").selectExpr("*", replicate_expr)
        self._append(df.withColumns(dict(audit_columns)))

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``table`` or ``database.table`` and sync its partitions."""
        if database := name.rpartition(".")[0]:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
                {"database": database},
            )
        sql_params = {"name": name, "location": self.location}
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({PARTITION_COLUMN}) LOCATION :location",
            sql_params,
        )
        metadata = json.loads(
            self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", sql_params
            ).first()[0]
        )
        if "location" not in metadata or not files.is_same_location(
            self.spark, metadata["location"], self.location
        ):
            raise ValueError(f"the name {name} already belongs to another table")
        self.spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_params)

    def _same_days(self, epoch_days: Iterable[int]) -> DataFrame:
        return self.read().filter(_epoch_day().isin(list(epoch_days)))

    def _append(self, df: DataFrame, balanced: bool = False) -> None:
        # A random attempt ID stops this write from committing partial output left by a killed job.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        writer = self._writer(df, balanced).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(self.location)

    def _writer(self, df: DataFrame, balanced: bool = False) -> DataFrameWriter:
        if files.exists(self.spark, files.join(self.location, STREAM_METADATA_DIR)):
            raise ValueError(
                f"{self.location} is written by a stream, whose log would hide any other rows"
            )
        df = df.select(*self.schema.names)
        return (df if balanced else repartition_by_day(df)).write.partitionBy(
            PARTITION_COLUMN
        )
