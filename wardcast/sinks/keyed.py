"""A Parquet table that holds one row per key and supports upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last, lit
from pyspark.sql.types import LongType, StructField, StructType

from wardcast import files
from wardcast.operators.joins import first_per_key, measured_keys
from wardcast.runtime import estimate_sort_partitions
from wardcast.sinks.versioned import VersionedTable

COMPACT_EVERY = 8
MAX_PENDING_BATCHES = 256
MAX_PENDING_SHARE = 0.5


class KeyedTable:
    """A merge-on-read table: a full snapshot plus later change batches. The latest row per key takes precedence.

    An upsert writes only its own rows, not the whole table. Every ``compact_every`` batches, pending changes
    are compacted into a new snapshot if they have reached half the current one's size. This keeps reads fast
    without rewriting a large table for a few changes. Keys must not be null. A ``bucketed`` snapshot is
    never shuffled on read, regardless of how many changes are pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
        bucketed: bool = False,
    ) -> None:
        change_schema = StructType([*schema, StructField("_batch", LongType())])
        self._snapshots = VersionedTable(
            spark, files.join(location, "snapshots"), schema, keys if bucketed else ()
        )
        self._changes = VersionedTable(
            spark, files.join(location, "changes"), change_schema
        )
        self._columns = schema.names
        self._keys = list(keys)
        self._compact_every = compact_every

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if the table has never been written."""
        return max(self._snapshots.newest() + self._changes.newest(), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``."""
        snapshot_versions, change_versions = self._parts(before)
        snapshot_df = self._snapshots.read(snapshot_versions)
        if not change_versions:
            return snapshot_df
        changes_df = self._changes.read(change_versions)
        unchanged_df = snapshot_df.join(
            measured_keys(changes_df, self._keys), self._keys, "left_anti"
        )
        # Keys are unique within a batch, so a pre-shuffle sort would remove few duplicates.
        latest_df = first_per_key(
            changes_df.repartition(*self._keys), self._keys, [desc("_batch")]
        )
        return unchanged_df.select(self._columns).unionByName(
            latest_df.select(self._columns)
        )

    def read_unresolved(self) -> DataFrame:
        """Scan the snapshot and changes without merging. Unlike :meth:`read`, this may return superseded rows."""
        snapshot_versions, change_versions = self._parts()
        return self._snapshots.read(snapshot_versions).unionByName(
            self._changes.read(change_versions).select(self._columns)
        )

    def upserted_by(self, batch: int) -> DataFrame:
        """Return the rows inserted or updated by ``batch``."""
        source_table = (
            self._changes
            if self._changes.versions(batch + 1, batch - 1)
            else self._snapshots
        )
        return source_table.read([batch]).select(self._columns)

    def replaced_by(self, batch: int) -> DataFrame:
        """Return the previous version of each row updated by ``batch``. Other keys are filtered out at the scan."""
        snapshot_versions, change_versions = self._parts(before=batch)
        previous_df = self._snapshots.read(snapshot_versions).unionByName(
            self._changes.read(change_versions), allowMissingColumns=True
        )
        matched_df = previous_df.join(
            measured_keys(self.upserted_by(batch), self._keys), self._keys, "left_semi"
        )
        return first_per_key(
            matched_df, self._keys, [desc_nulls_last("_batch")]
        ).select(self._columns)

    def superseded_folders(self) -> list[str]:
        """List the directories not needed to read the table or replay its last batch, for retention cleanup."""
        [retained_version] = self._snapshots.newest(before=self.last_batch()) or [-1]
        old_snapshots = self._snapshots.versions(before=retained_version)
        old_changes = self._changes.versions(before=retained_version + 1)
        return self._snapshots.folders(old_snapshots) + self._changes.folders(
            old_changes
        )

    def upsert(
        self, rows: DataFrame, batch: int | None = None, buckets: int | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Replaying a batch ID is a no-op.

        ``buckets`` sets the initial snapshot's bucket count; later snapshots derive theirs from the stored rows.
        """
        last_batch_id = self.last_batch()
        batch = last_batch_id + 1 if batch is None else batch
        if last_batch_id < 0:
            self._snapshots.write(rows, batch, buckets)
        elif batch > last_batch_id:
            self._changes.write(
                rows.withColumn("_batch", lit(batch).cast("long")), batch
            )
            if self._is_due_for_compaction():
                buckets = (
                    estimate_sort_partitions(self.read_unresolved())
                    if self._snapshots.bucket_by
                    else None
                )
                self._snapshots.write(self.read(), batch, buckets)

    def _is_due_for_compaction(self) -> bool:
        snapshot_versions, change_versions = self._parts()
        if len(change_versions) % self._compact_every:
            return False
        size_limit_reached = self._changes.size(
            change_versions
        ) >= MAX_PENDING_SHARE * self._snapshots.size(snapshot_versions)
        return size_limit_reached or len(change_versions) >= MAX_PENDING_BATCHES

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        snapshot_versions = self._snapshots.newest(before)
        return snapshot_versions, self._changes.versions(
            before, after=max(snapshot_versions, default=-1)
        )
