"""Exact deduplication against a persistent index of all texts seen so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex, when

from wardcast.llm import corpus, skew
from wardcast.llm.digest_table import DigestTable
from wardcast.runtime import materialise


class DigestIndex:
    """Index mapping the SHA-256 of every ingested text to the document retained for it.

    The index is stored at ``location`` and persists across sessions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.table = DigestTable(
            spark, location, "keep_id bigint, delivery string", buckets
        )

    def add(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Index a delivery's new texts and flag which of its rows are kept after deduplication.

        Texts must match exactly; null is treated as empty. A text from an earlier delivery keeps its original
        document. For a new text, the row with the largest ``doc_id`` is kept: null ids rank last, and exactly
        one row is kept on a tie. The operation is idempotent: adding a delivery again under the same name,
        e.g. after a crash, returns the same result and writes no duplicates.

        Returns one row per input row (empty for empty input; other columns are ignored): ``doc_id``,
        ``keep_id``, ``group_size`` (this delivery's row count for the text), ``kept`` and ``digest``.
        """
        is_kept = col("row_id").eqNullSafe(col("kept_row")).alias("kept")
        return self._record(docs, delivery).select(
            "doc_id", "keep_id", "group_size", is_kept, "digest"
        )

    def add_and_filter(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Index a delivery as :meth:`add` does, and return the deduplicated rows with all their columns."""
        retained_rows = self._record(docs, delivery).filter(
            "kept_row IS NOT NULL AND doc_id <=> keep_id"
        )
        return corpus.select_distinct_documents(docs, retained_rows)

    def _record(self, docs: DataFrame, delivery: str) -> DataFrame:
        digest = unhex(sha2(corpus.text(), 256)).alias("digest")
        hashed_docs = corpus.materialize_with_row_id(
            docs.select(corpus.doc_id(), corpus.text_key(), digest)
        )
        digest_groups = materialise(
            hashed_docs.groupBy("digest").agg(
                F.max(struct("doc_id", "row_id")).alias("best"),
                count("*").alias("group_size"),
            )
        )
        new_digests = self.table.missing(digest_groups)
        self.table.append(new_digests.select("digest", "best.doc_id", lit(delivery)))

        is_first_occurrence = (col("delivery") == delivery) & col("keep_id").eqNullSafe(
            col("best.doc_id")
        )
        dedup_results = digest_groups.join(
            self.table.rows().hint("merge"), "digest"
        ).select(
            "digest",
            "keep_id",
            "group_size",
            when(is_first_occurrence, col("best.row_id")).alias("kept_row"),
        )
        return skew.salted_left_join(hashed_docs, dedup_results, ["digest"], ["row_id"])
