"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from wardcast.llm import corpus, skew
from wardcast.llm.batches import Columns, map_slices
from wardcast.llm.components import connected_components
from wardcast.llm.hamming_trie import BITS, find_spanning_edges
from wardcast.runtime import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Largest block size that cannot overflow the uint16 bit counters.
_SHINGLES_PER_BLOCK = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash, the bitwise majority of its shingles' XXH64 hashes, as a signed integer.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts, and
    tied bits are 0. A text with too few words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while block := b"".join(islice(hashes, _SHINGLES_PER_BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Only distinct
    fingerprints are searched, so a large group of duplicates costs no more than one document.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint`` and ``component_id``
    (the group's smallest id, or null if all its ids are null). Other columns are ignored. Empty input
    produces empty output.
    """
    grouped_df = _with_group_representative(docs, shingle_words, max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ``doc_id``. All columns are unchanged."""
    grouped_df = _with_group_representative(docs, shingle_words, max_distance)
    return corpus.select_distinct_documents(
        docs, grouped_df.filter("doc_id <=> first.doc_id AND text_key = first.text_key")
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    texts_df = docs.select(corpus.doc_id(), corpus.text_key(), corpus.text())
    fingerprints_df = corpus.materialize_with_row_id(
        map_slices(
            texts_df,
            compute_fingerprints,
            "doc_id long, text_key long, fingerprint long",
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *corpus.IDENTITY)
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own_first"))
    )

    components_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    linked_df = materialise(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    linked_df = skew.with_group_aggregates(
        linked_df,
        ["component"],
        ["fingerprint"],
        F.min("own_first").alias("linked_first"),
    )
    representatives_df = distinct_df.join(
        linked_df.select("fingerprint", "linked_first"), "fingerprint", "left"
    )
    representatives_df = representatives_df.select(
        "fingerprint", coalesce("linked_first", "own_first").alias("first")
    )
    return skew.salted_left_join(
        fingerprints_df, representatives_df, ["fingerprint"], ["row_id"]
    )
