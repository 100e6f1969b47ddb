"""Stream deduplication, so that redelivered rows are counted only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns its key, whereas an
    aggregation combines duplicates before the shuffle. A micro-batch has a single timestamp, even when
    replayed, so a row is new if all of its occurrences have the same timestamp.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    aggregated = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return aggregated.filter("_is_new").drop("_is_new")
