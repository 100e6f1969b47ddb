"""Token counting backed by a persistent cache, so each text is encoded only once per tokenizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, octet_length, sha2, struct, unhex

from wardcast.llm import corpus, skew
from wardcast.llm.batches import Columns, map_slices
from wardcast.llm.digest_table import DigestTable
from wardcast.llm.tokenizing import Tokenizer
from wardcast.runtime import materialise


class TokenCountCache:
    """A persistent cache of token counts, keyed by a SHA-256 of the tokenizer version and the normalised text.

    The cache is stored at ``location``, persists across sessions and supports any number of tokenizers.
    It is not safe for use by concurrent jobs.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.table = DigestTable(spark, location, "n_tokens bigint", buckets)

    def count(self, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Count the tokens in each full text, encoding and storing only the distinct cache misses.

        Returns one row per input row, regardless of id, with ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.
        Both counts are 0 for a null or empty text. Other columns are ignored. Empty input produces empty output.
        """
        keyed_df = corpus.materialize_with_row_id(
            docs.select(
                corpus.doc_id(),
                corpus.text_key(),
                octet_length(corpus.text()).cast("long").alias("n_bytes"),
                _cache_key(tokenizer).alias("digest"),
            )
        )
        # Materialise first, or Spark would join against a small cache before deduplicating the texts.
        representatives_df = materialise(
            keyed_df.groupBy("digest").agg(
                F.min(struct(*corpus.IDENTITY)).alias("example")
            )
        )
        misses_df = materialise(
            self.table.missing(representatives_df).select("digest", "example.*")
        )
        if not misses_df.isEmpty():
            self.table.append(
                _count_tokens_for_misses(docs, keyed_df, misses_df, tokenizer)
            )
        return skew.salted_left_join(
            keyed_df, self.table.rows(), ["digest"], ["row_id"]
        ).select("doc_id", "n_bytes", "n_tokens")


def _cache_key(tokenizer: Tokenizer) -> Column:
    return unhex(
        sha2(concat(lit(tokenizer.version), tokenizer.normalised(corpus.text())), 256)
    )


def _count_tokens_for_misses(
    docs: DataFrame, keyed_df: DataFrame, misses_df: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return ``digest`` and ``n_tokens`` for each cache miss by tokenizing its representative document."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        return {"n_tokens": np.diff(broadcast_tokenizer.value.encode(batch["text"])[1])}

    def select_with_join_key(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(struct(*corpus.IDENTITY).alias("document"), *columns)

    miss_keys_df = (
        select_with_join_key(keyed_df)
        .join(select_with_join_key(misses_df), "document", "left_semi")
        .select("document.*")
    )
    texts_df = corpus.select_distinct_documents(
        docs.select(corpus.doc_id(), corpus.text()), miss_keys_df
    ).select("*", corpus.text_key())
    counts_df = map_slices(
        texts_df, count_tokens, "doc_id long, text_key long, n_tokens long"
    )
    return (
        select_with_join_key(counts_df, "n_tokens")
        .join(select_with_join_key(misses_df, "digest"), "document")
        .select("digest", "n_tokens")
    )
