"""Helpers for reading documents, deriving their keys and joining results back to them.

Ids may be null or non-unique, so documents use a composite key of id and text hash (``IDENTITY``). Rows
with the same key are duplicates of one document. Null text is always treated as an empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from wardcast import files
from wardcast.operators.joins import first_per_key
from wardcast.runtime import materialise, repartition_for_parsing

IDENTITY = ("doc_id", "text_key")
MAX_BROADCAST_ROWS = 1_000_000


def table_location(data_dir: str, table: str) -> str:
    """Return the path ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "documents"))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def text_key() -> Column:
    return xxhash64(text()).alias("text_key")


def materialize_with_row_id(rows: DataFrame) -> DataFrame:
    """Add a ``row_id`` that is unique even for duplicate rows, and materialise it to stay stable across retries."""
    return materialise(rows.withColumn("row_id", monotonically_increasing_id()))


def sample_ids(rows: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ids with the smallest hashes. The result is small enough to broadcast.

    Ids whose hash is too large to qualify are filtered out during the scan, before any shuffle or sort.
    """
    id_hash = xxhash64(doc_id())
    sample_fraction = (2 * limit + 100) / (
        rows.agg(approx_count_distinct(id_hash)).first()[0] or 1
    )
    candidate_ids = (
        rows.filter(id_hash / 2.0**64 + 0.5 <= sample_fraction)
        .select(doc_id())
        .distinct()
    )
    return broadcast(materialise(candidate_ids.orderBy(id_hash).limit(limit)))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_document_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    name: str,
    how: str = "left",
    few: bool = False,
) -> DataFrame:
    """Join ``attributes`` (one row per ``IDENTITY`` key) to the documents as the struct column ``name``.

    Attributes grow with the corpus, so they are broadcast only if the caller has checked the row count and
    set ``few``. Otherwise a shuffle hash join is used, which shuffles the texts but avoids sorting them.
    """
    struct_col = col(name)
    nested_attributes = attributes.select(struct("*").alias(name)).hint(
        "broadcast" if few else "shuffle_hash"
    )
    return docs.join(
        nested_attributes,
        doc_id().eqNullSafe(struct_col["doc_id"])
        & (text_key() == struct_col["text_key"]),
        how,
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded_keys`` on the ``IDENTITY`` key."""
    excluded_keys = materialise(excluded_keys.select(*IDENTITY).distinct())
    return join_document_attributes(
        docs,
        excluded_keys,
        temp_column_name(),
        "left_anti",
        few=excluded_keys.count() <= MAX_BROADCAST_ROWS,
    )


def select_distinct_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row per selected document. ``selected_keys`` must list each key once per matching row in ``docs``.

    Small key sets are broadcast to avoid shuffling the texts. Only documents with duplicate
    rows are sorted.
    """
    selected_keys = materialise(selected_keys.groupBy(*IDENTITY).count())
    limit = min(MAX_BROADCAST_ROWS, docs.count() // 10)
    name = temp_column_name()

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return join_document_attributes(
            docs, keys.select(*IDENTITY), name, "left_semi", few=keys.count() <= limit
        )

    unique_keys = selected_keys.filter(col("count") == 1)
    duplicate_keys = selected_keys.filter(col("count") > 1)
    if duplicate_keys.isEmpty():
        return filter_by_keys(unique_keys)
    duplicate_rows = filter_by_keys(duplicate_keys).select(
        doc_id(), text_key(), struct("*").alias("row")
    )
    return filter_by_keys(unique_keys).union(
        first_per_key(duplicate_rows, IDENTITY, [to_json("row")]).select("row.*")
    )


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace the text where ``new_text`` is not null, and update the ``n_chars`` column if present."""
    column_updates = {"text": coalesce(new_text, col("text"))}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = coalesce(
            length(new_text).cast(docs.schema["n_chars"].dataType), col("n_chars")
        )
    return docs.withColumns(column_updates)
