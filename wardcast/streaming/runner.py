"""Run streaming queries over all available input, then stop.

Each run resumes from its checkpoint and processes only new files, so the same call handles the
initial load, daily incremental loads and failure recovery.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wardcast import files
from wardcast.sinks.history import STREAM_METADATA_DIR
from wardcast.sinks.keyed import KeyedTable
from wardcast.sinks.totals import RunningTotals
from wardcast.sources.tables import read_or_empty

# Keep large state (one entry per case or score) in RocksDB rather than on the heap. Changelog
# checkpointing uploads only the changes from each micro-batch.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchAggregator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only streaming table at ``location/name``. The file sink's log ensures exactly-once output."""

    spark: SparkSession
    location: str
    name: str
    schema: StructType

    @classmethod
    def catch_up(
        cls, stream: DataFrame, location: str, name: str, *partition_by: str
    ) -> AppendOnlyTable:
        """Append all available input. Reject batch-written tables, since the sink's log would hide their rows."""
        spark = stream.sparkSession
        table_path = files.join(location, name)
        if (
            entries := files.children(spark, table_path)
        ) and STREAM_METADATA_DIR not in entries:
            raise ValueError(f"{table_path} was not written by a stream")
        writer = (
            stream.writeStream.format("parquet")
            .option("path", table_path)
            .partitionBy(*partition_by)
        )
        run_until_idle(spark, _with_checkpoint(writer, location, name))
        return cls(spark, location, name, stream.schema)

    def read(self) -> DataFrame:
        return read_or_empty(
            self.spark, files.join(self.location, self.name), self.schema
        )

    def account(
        self, aggregate_batch: BatchAggregator, keys: Sequence[str]
    ) -> DataFrame:
        """Update and return the running totals in ``location/account``, reading only the table's new files."""
        appended = self.spark.readStream.schema(self.schema).parquet(
            files.join(self.location, self.name)
        )
        return maintain_running_totals(
            appended, aggregate_batch, keys, self.location, "account"
        )


def maintain_running_totals(
    stream: DataFrame,
    aggregate_batch: BatchAggregator,
    keys: Sequence[str],
    location: str,
    name: str,
    large_state: bool = False,
) -> DataFrame:
    """Aggregate each micro-batch into the running totals in ``location/name`` and return the updated totals."""
    spark = stream.sparkSession
    totals = RunningTotals(
        spark, files.join(location, name), aggregate_batch(stream).schema, keys
    )

    def add_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > totals.last_batch():
            totals.add(aggregate_batch(batch_df), batch_id)
        else:
            _drain_replayed_batch(batch_df)

    writer = _with_checkpoint(
        stream.writeStream.outputMode("update").foreachBatch(add_batch), location, name
    )
    run_until_idle(spark, writer, large_state=large_state)
    return totals.read()


def build_upsert_writer(
    aggregated: DataFrame,
    table: KeyedTable,
    location: str,
    after_batch: Callable[[int], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's changed rows. ``after_batch`` must be idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.upsert(batch_df, batch_id)
        else:
            _drain_replayed_batch(batch_df)
        if after_batch:
            after_batch(batch_id)

    return _with_checkpoint(
        aggregated.writeStream.outputMode("update").foreachBatch(upsert_batch),
        location,
        "upserts",
    )


def run_until_idle(
    spark: SparkSession, *writers: DataStreamWriter, large_state: bool = False
) -> None:
    """Run the writers concurrently until each has processed all currently available files."""
    # A stream's shuffle partition count is fixed on its first run, and AQE cannot coalesce the partitions.
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    queries = []
    try:
        with _apply_conf_defaults(
            spark, defaults | (LARGE_STATE_CONF if large_state else {})
        ):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _drain_replayed_batch(batch_df: DataFrame) -> None:
    """Evaluate an already written micro-batch with a no-op sink, so Spark can commit its state after a failure."""
    batch_df.write.format("noop").mode("append").save()


def _with_checkpoint(
    writer: DataStreamWriter, location: str, name: str
) -> DataStreamWriter:
    return writer.option(
        "checkpointLocation", files.join(location, "checkpoints", name)
    )


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
