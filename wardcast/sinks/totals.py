"""A small table of running totals, updated incrementally by each batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.sinks.versioned import VersionedTable


class RunningTotals:
    """Running sums of all non-key columns, grouped by key. Each batch publishes a full new version."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
    ) -> None:
        self._published = VersionedTable(spark, location, schema)
        self._keys = list(keys)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._published.newest(), default=-1)

    def read(self) -> DataFrame:
        return self._published.latest()

    def add(self, deltas: DataFrame, batch: int) -> None:
        """Add a batch's deltas, which may be negative, to the totals. Replaying a batch is a no-op."""
        sum_exprs = [
            F.sum(column).alias(column)
            for column in deltas.columns
            if column not in self._keys
        ]
        combined_df = self._published.latest(before=batch).unionByName(deltas)
        self._published.write(combined_df.groupBy(self._keys).agg(*sum_exprs), batch)
