"""An append-only table bucketed by digest, so it can be joined without being shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast import files
from wardcast.runtime import get_shuffle_parallelism
from wardcast.sinks.buckets import register_bucketed_table

_FOLDER_PREFIX = "buckets-"


class DigestTable:
    """Parquet table with a binary ``digest`` followed by the given columns, bucketed and sorted by ``digest``.

    The bucket count is fixed by the first append and stored in the directory name, so later sessions can
    open the table from its location alone. Choose it for the table's expected final size; it defaults to
    the session's shuffle parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: str,
        buckets: int | None = None,
    ):
        bucket_dirs = [
            name
            for name in files.children(spark, location)
            if name.startswith(_FOLDER_PREFIX)
        ]
        self.buckets = (
            int(bucket_dirs[0].removeprefix(_FOLDER_PREFIX))
            if bucket_dirs
            else buckets or get_shuffle_parallelism(spark)
        )
        if buckets not in (None, self.buckets):
            raise ValueError(f"{location} has {self.buckets} buckets, not {buckets}")
        self._spark, self._columns = spark, columns
        self._folder = files.join(location, f"{_FOLDER_PREFIX}{self.buckets}")
        self._name = register_bucketed_table(
            spark, self._folder, f"digest binary, {columns}", ["digest"], self.buckets
        )
        spark.catalog.refreshTable(self._name)

    def rows(self) -> DataFrame:
        return self._spark.table(self._name)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return rows whose digest is not in the table, using a sort-merge anti-join that shuffles only ``df``."""
        return df.join(
            self.rows().select("digest").hint("merge"), "digest", "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, writing at most one sorted file per bucket. Columns must match the table's by position."""
        df.repartition(self.buckets, "digest").write.insertInto(self._name)

    def compact_into(self, location: str, buckets: int | None = None) -> None:
        """Copy the table to an empty location as one sorted file per bucket, leaving the source unchanged.

        Use this to merge the files that each append adds, or to rebucket a table that has outgrown its ``buckets``.
        """
        target = DigestTable(
            self._spark, location, self._columns, buckets or self.buckets
        )
        if not target.rows().isEmpty():
            raise ValueError(f"{location} holds digests already")
        # Read as plain Parquet; otherwise Spark skips the shuffle but still splits buckets across tasks.
        if not self.rows().isEmpty():
            target.append(
                self._spark.read.schema(self.rows().schema).parquet(self._folder)
            )
