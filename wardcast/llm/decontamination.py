"""Detect benchmark contamination in training documents, including edited or paraphrased items.

Rare word n-grams from the benchmark items serve as seeds. Passages around each seed hit are joined to the
items containing that seed, and each candidate pair is scored with Smith-Waterman alignment. Words are runs
of letters and digits; matching ignores case and accents.

Rarity is estimated from the corpus's unigram frequencies. Observed n-gram frequency would be misleading:
an item that has leaked into thousands of documents no longer has any infrequent n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    percent_rank,
    sort_array,
    struct,
)

from wardcast.llm import corpus, skew
from wardcast.llm.alignment import GAP, MATCH, Alignment, align
from wardcast.llm.batches import (
    Columns,
    to_binary_array,
    from_binary_array,
    map_slices,
    offsets_to_segment_ids,
)
from wardcast.llm.characters import Words, fold, mix64
from wardcast.llm.sketch import MaxSketch
from wardcast.runtime import materialise

_WORD_HASH_DTYPE = np.dtype("<u4")
# Maximum alignment span as a multiple of item length; beyond this, gap penalties outweigh all possible matches.
_MAX_SPAN_FACTOR = 1 + MATCH // -GAP
# Maximum distance between seed hits in one passage, as a multiple of their window radius.
_MAX_PASSAGE_RADII = 4
# Vocabulary size for add-one smoothing, which keeps frequency estimates low in a very small corpus.
_ASSUMED_VOCABULARY = 50_000


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for selecting seeds and accepting matches.

    An n-gram of ``seed_words`` words is a seed if its probability times the number of items containing it is
    at most ``max_seed_chance``. The rarest quartile of each item's n-grams always qualifies. Items shorter
    than ``seed_words`` are too short to identify and are ignored.

    A match must score at least as high as a verbatim copy of a ``min_similarity`` fraction of the item. This
    threshold is clamped between ``min_words`` and ``sure_words`` words, then capped at the item length.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-7
    min_similarity: float = 0.4
    min_words: int = 8
    sure_words: int = 13

    def needed_score(self, item_length: Column) -> Column:
        required_words = least(
            greatest(item_length * self.min_similarity, lit(self.min_words)),
            lit(self.sure_words),
        )
        return ceil(MATCH * least(required_words, item_length))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the best match for each benchmark item (``item_id``, ``text``) in each document that contains it.

    Items with identical word sequences are aligned once and share a row, with their smallest ``item_id`` and
    their id count as ``n_items``. Each row also has the document's ``IDENTITY`` key, the alignment ``score``,
    ``similarity`` (1 for a verbatim copy of the whole item), and the span ``first_word`` to ``end_word`` in the
    document. The benchmark can be any size because only fixed-size sketches are broadcast.
    """
    items = _deduplicate_items(benchmark)
    seeds = materialise(_select_seed_ngrams(docs, items, criteria))
    passages = corpus.materialize_with_row_id(
        _extract_candidate_passages(docs, seeds, criteria.seed_words)
    ).withColumnRenamed("row_id", "passage")

    hits = passages.select("passage", inline(arrays_zip("hit", "seed")))
    matched_hits = skew.salted_left_join(hits, seeds, ["seed"], ["passage"]).filter(
        col("item").isNotNull()
    )
    pairs = matched_hits.groupBy("passage", "item").agg(
        sort_array(collect_set("hit")).alias("hits")
    )
    pairs = skew.salted_left_join(
        materialise(pairs), items, ["item"], ["passage"]
    ).join(passages.drop("hit", "seed"), "passage")
    pairs = pairs.withColumn("needed", criteria.needed_score(col("item_length")))

    schema = (
        "doc_id long, text_key long, item long, item_id long, n_items long, item_length int,"
        " needed long, score long, start long, end long"
    )
    alignments = map_slices(pairs, _align_pairs, schema, sized_by="words").filter(
        "score >= needed"
    )
    similarity = (col("score") / (MATCH * col("item_length"))).alias("similarity")
    best_alignment = F.max(
        struct(similarity, "score", (-col("start")).alias("earliness"), "end")
    ).alias("best")
    group_cols = (*corpus.IDENTITY, "item_id", "n_items")
    matches = alignments.groupBy(*group_cols, "item").agg(best_alignment)
    return matches.selectExpr(
        *group_cols,
        "best.score",
        "best.similarity",
        "-best.earliness first_word",
        "best.end end_word",
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the most similar match for each input row.

    See ``find_benchmark_matches`` for the match columns. Ties are broken by the smallest ``item_id``. Documents
    and items with null or empty text never match. Null ids and duplicate rows are processed normally, and extra
    columns are ignored. An empty benchmark flags no documents, and an empty corpus produces no rows.
    """
    match_struct = struct("item_id", "score", "similarity", "first_word", "end_word")
    best_match = F.min(struct(-col("similarity"), match_struct.alias("copy")))["copy"]
    matches_by_doc = find_benchmark_matches(docs, benchmark, criteria).groupBy(
        *corpus.IDENTITY
    )
    matches_by_doc = matches_by_doc.agg(
        F.sum("n_items").alias("n_items"), best_match.alias("copy")
    )

    doc_keys = docs.select(struct(corpus.doc_id(), corpus.text_key()).alias("document"))
    matches_by_doc = matches_by_doc.select(
        struct(*corpus.IDENTITY).alias("document"), "n_items", "copy"
    )
    return doc_keys.join(matches_by_doc, "document", "left").select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "copy.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` would flag, leaving the other rows unchanged."""
    return corpus.without(docs, find_benchmark_matches(docs, benchmark, criteria))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(fold(texts))
    return words.hashes().astype(_WORD_HASH_DTYPE), words.bounds


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` words, including windows that cross text boundaries."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    keys = np.zeros(ngram_count, np.uint64)
    for offset in range(ngram_size):
        keys = mix64(keys + word_hashes[offset : offset + ngram_count])
    return keys.view(np.int64)


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate benchmark items by word sequence and assign each a surrogate key, ``item``."""

    def hash_item_words(batch: pa.RecordBatch) -> Columns:
        word_hashes, offsets = _hash_words(batch["text"])
        return {
            "item_words": to_binary_array(word_hashes, offsets),
            "item_length": np.diff(offsets),
        }

    texts = benchmark.select(col("item_id").cast("long"), corpus.text())
    items = map_slices(
        texts, hash_item_words, "item_id long, item_words binary, item_length int"
    ).distinct()
    items = items.groupBy("item_words", "item_length")
    items = items.agg(F.min("item_id").alias("item_id"), count("*").alias("n_items"))
    return corpus.materialize_with_row_id(items).withColumnRenamed("row_id", "item")


def _select_seed_ngrams(
    docs: DataFrame, items: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Return ``seed``, ``item`` and ``item_length`` for the rare n-grams of each item."""
    ngram_size = criteria.seed_words

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        word_hashes, offsets = from_binary_array(batch["item_words"], _WORD_HASH_DTYPE)
        item_indices = offsets_to_segment_ids(offsets)
        starts = np.flatnonzero(
            np.arange(len(word_hashes)) + ngram_size <= offsets[item_indices + 1]
        )
        unigram_hashes = _hash_ngrams(word_hashes, 1)[
            starts[:, None] + np.arange(ngram_size)
        ]
        return {
            "item": batch["item"].take(item_indices[starts]),
            "item_length": batch["item_length"].take(item_indices[starts]),
            "seed": _hash_ngrams(word_hashes, ngram_size)[starts],
            "parts": pa.ListArray.from_arrays(
                np.arange(len(starts) + 1) * ngram_size, unigram_hashes.ravel()
            ),
        }

    schema = "item long, item_length int, seed long, parts array<long>"
    ngrams = materialise(
        map_slices(items, extract_ngrams, schema, sized_by="item_words").distinct()
    )
    ngram_words = ngrams.groupBy("seed", "parts").agg(count("*").alias("n_items"))
    ngram_words = ngram_words.select("seed", "n_items", explode("parts").alias("word"))

    word_counts, n_words = _count_words(
        docs, ngrams.select(explode("parts").alias("word"))
    )
    frequency = (coalesce("count", lit(0)) + 1) / (n_words + _ASSUMED_VOCABULARY)
    # Round to integers so the sum is order-independent and ties are broken deterministically.
    surprisal = F.sum(F.round(-100 * log(frequency))) - F.round(100 * log("n_items"))
    rarity_scores = (
        skew.salted_left_join(ngram_words, word_counts, ["word"], ["seed"])
        .groupBy("seed", "n_items")
        .agg(surprisal.alias("surprise"))
    )

    rarity_rank = percent_rank().over(
        Window.partitionBy("item").orderBy(desc("surprise"))
    )
    is_rare = exp(-col("surprise") / 100) <= criteria.max_seed_chance
    ranked_ngrams = skew.salted_left_join(
        ngrams, rarity_scores, ["seed"], ["item"]
    ).withColumn("place", rarity_rank)
    return ranked_ngrams.filter(is_rare | (col("place") <= 0.25)).select(
        "seed", "item", "item_length"
    )


def _count_words(docs: DataFrame, target_words: DataFrame) -> tuple[DataFrame, int]:
    """Return the corpus-wide ``count`` of each target ``word``, and the total number of words in the corpus."""
    sketch = MaxSketch(target_words, col("word"), lit(1))

    def count_words(batch: pa.RecordBatch) -> Columns:
        unigram_hashes = _hash_ngrams(_hash_words(batch["text"])[0], 1)
        matched_words, counts = np.unique(
            unigram_hashes[sketch.find(unigram_hashes)[0]], return_counts=True
        )
        total_sentinel = pa.nulls(1, pa.int64())
        return {
            "word": pa.concat_arrays([pa.array(matched_words), total_sentinel]),
            "n": np.append(counts, len(unigram_hashes)),
        }

    partial_counts = map_slices(
        docs.select(corpus.text()), count_words, "word long, n long"
    )
    word_counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("n").alias("count"))
    )
    total_row = word_counts.filter("word IS NULL").first()
    return word_counts.filter("word IS NOT NULL"), (
        total_row["count"] if total_row else 0
    )


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, ngram_size: int
) -> DataFrame:
    """Extract candidate passages from the windows around each document's seed hits.

    A passage is replicated for every item it joins to, so it is limited to a few times the item length. A document
    containing a whole benchmark is split into many overlapping passages and costs no more than the items separately.

    Returns the document's ``IDENTITY`` key, the passage's ``words``, its ``offset`` in the document, and the
    parallel arrays ``seed`` (seed hashes) and ``hit`` (their positions in the passage).
    """
    sketch = MaxSketch(
        seeds, col("seed"), ceil(log2(_MAX_SPAN_FACTOR * col("item_length")))
    )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        word_hashes, doc_offsets = _hash_words(batch["text"])
        ngram_hashes = _hash_ngrams(word_hashes, ngram_size)
        hits, log2_radii = sketch.find(ngram_hashes)
        doc_indices = np.searchsorted(doc_offsets, hits, "right") - 1
        valid_indices = np.flatnonzero(
            hits + ngram_size <= doc_offsets[doc_indices + 1]
        )
        valid_indices = valid_indices[
            np.argsort(log2_radii[valid_indices], kind="stable")
        ]
        hits, doc_indices, radii = (
            hits[valid_indices],
            doc_indices[valid_indices],
            1 << log2_radii[valid_indices].astype(np.int64),
        )
        block_ids = (hits - doc_offsets[doc_indices]) // (_MAX_PASSAGE_RADII * radii)
        starts, ends, hit_offsets = _merge_overlapping_windows(
            np.maximum(hits - radii, doc_offsets[doc_indices]),
            np.minimum(hits + radii, doc_offsets[doc_indices + 1]),
            radii,
            block_ids,
        )
        doc_indices = doc_indices[hit_offsets[:-1]]
        return {
            **{name: batch[name].take(doc_indices) for name in corpus.IDENTITY},
            "offset": starts - doc_offsets[doc_indices],
            "words": [
                word_hashes[start:end].tobytes() for start, end in zip(starts, ends)
            ],
            "hit": pa.ListArray.from_arrays(
                hit_offsets, hits - starts[offsets_to_segment_ids(hit_offsets)]
            ),
            "seed": pa.ListArray.from_arrays(hit_offsets, ngram_hashes[hits]),
        }

    schema = "doc_id long, text_key long, offset long, words binary, hit array<long>, seed array<long>"
    return map_slices(
        docs.select(corpus.doc_id(), corpus.text_key(), corpus.text()),
        extract_passages,
        schema,
    )


def _merge_overlapping_windows(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted, overlapping windows with equal keys. Return the merged starts, ends and offsets into the input."""
    is_group_start = starts >= np.concatenate([[0], ends])[:-1]
    for key in keys:
        is_group_start[1:] |= key[1:] != key[:-1]
    first_indices = np.flatnonzero(is_group_start)
    offsets = np.append(first_indices, len(starts))
    return starts[first_indices], ends[offsets[1:] - 1], offsets


def _align_pairs(batch: pa.RecordBatch) -> Columns:
    best_alignments = []
    for row in batch.select(["item_words", "words", "hits", "offset"]).to_pylist():
        item, passage = (
            np.frombuffer(row[name], _WORD_HASH_DTYPE)
            for name in ("item_words", "words")
        )
        hits = np.array(row["hits"])
        radius = _MAX_SPAN_FACTOR * len(item)
        alignments = []
        for start, end in zip(
            *_merge_overlapping_windows(np.maximum(hits - radius, 0), hits + radius)[:2]
        ):
            window_alignment = align(item, passage[start:end])
            offset = row["offset"] + start
            alignments.append(
                Alignment(
                    window_alignment.score,
                    offset + window_alignment.start,
                    offset + window_alignment.end,
                )
            )
        best_alignments.append(max(alignments, key=lambda alignment: alignment.score))
    return dict(zip(Alignment._fields, np.array(best_alignments, np.int64).T.copy()))
