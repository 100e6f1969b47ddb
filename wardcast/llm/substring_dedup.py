"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts wherever the hash is the minimum of some
window of ``max_chunk_bytes``. Boundaries therefore depend only on local content: an insertion shifts later
chunks without changing them. A single chunk is too short to identify a duplicate, since short phrases repeat
by chance in a large corpus. Each chunk is therefore hashed with enough following chunks to reach ``min_bytes``.

A passage of many short words may have too few bytes to guarantee such a run of chunks, so it is hashed whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, posexplode, struct, when

from wardcast.llm import corpus
from wardcast.llm.batches import Columns, lengths_to_offsets, map_slices
from wardcast.llm.characters import mix64, find_runs

HASH_WINDOW = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)

_GEAR_SHIFT = 32 // HASH_WINDOW
_INSIDE_WORD = np.uint32(1 << 30)
_INSIDE_CHARACTER = np.uint32(1 << 31)


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker that selects the spans to hash for deduplication.

    Detection is guaranteed for duplicates of at least ``sure_bytes`` bytes or ``sure_words`` words (split on
    ASCII whitespace). Apart from the word-based case, nothing shorter than ``min_bytes`` counts as a duplicate.
    Chunks average half of ``max_chunk_bytes``. About one chunk at each end of a duplicate goes undetected.
    """

    min_bytes: int = 128
    max_chunk_bytes: int = 64
    sure_words: int = 51

    def __post_init__(self):
        if not 4 <= self.max_chunk_bytes <= self.min_bytes:
            raise ValueError("max_chunk_bytes must lie between 4 and min_bytes")
        if self.sure_words < 1:
            raise ValueError("sure_words must be positive")

    @property
    def sure_bytes(self) -> int:
        return self.min_bytes + 2 * self.max_chunk_bytes + HASH_WINDOW

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the chunk boundaries, preferring nearby word starts and never splitting a UTF-8 character."""
        data = np.frombuffer(text, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        ranks = gear_hashes(data[:-1]) >> 2
        ranks |= (data[:-1] > ord(" ")) * _INSIDE_WORD | (
            data[1:] >> 6 == 2
        ) * _INSIDE_CHARACTER
        is_boundary[1:-1] = _is_window_minimum(ranks, self.max_chunk_bytes)
        return np.flatnonzero(is_boundary)

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the distinct spans to hash, sorted by position."""
        chunk_runs = self._chunk_runs(text)
        short_passages = self._short_passages(text)
        if not len(short_passages[0]):
            return chunk_runs
        starts, ends = np.concatenate([chunk_runs, short_passages], axis=1)
        return np.divmod(np.unique(starts * (len(text) + 1) + ends), len(text) + 1)

    def _short_passages(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return every span of ``sure_words`` consecutive words that is shorter than ``sure_bytes``."""
        starts, ends = find_runs(np.frombuffer(text, np.uint8) > ord(" "))
        ends = ends[self.sure_words - 1 :]
        short_indices = np.flatnonzero(ends - starts[: len(ends)] < self.sure_bytes)
        return starts[short_indices], ends[short_indices]

    def _chunk_runs(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest run of chunks reaching ``min_bytes`` from each boundary.

        Also includes the span from the start of the last run to the end of the text.
        """
        if len(text) < self.min_bytes:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        boundaries = self.cuts(text)
        starts = boundaries[boundaries <= len(text) - self.min_bytes]
        ends = boundaries[np.searchsorted(boundaries, starts + self.min_bytes)]
        if ends[-1] == len(text):
            return starts, ends
        return np.append(starts, starts[-1]), np.append(ends, len(text))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash ``hash = (hash << 2) + GEAR_TABLE[byte]`` at each byte by window doubling."""
    hashes = GEAR_TABLE.take(data)
    current_width = 1
    while current_width < HASH_WINDOW:
        hashes[current_width:] += hashes[:-current_width] << (
            current_width * _GEAR_SHIFT
        )
        current_width *= 2
    return hashes


def deduplicate_substrings(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Keep the first occurrence of each passage and remove all others, including those in the same document.

    Documents are ordered by ascending ``doc_id``, nulls last, with a text hash as the tiebreaker. Duplicate
    rows count as one document and get the same result. Null, empty and short texts have no duplicates. Other
    columns are ignored, and empty input produces empty output. Digests are 64-bit, so among n chunks, hash
    collisions cause a false positive rate of n / 2^64.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_spans`` (start and
    exclusive end, in code points), ``removed_chars``, ``repeated_chars`` (which also counts the retained
    first occurrences) and ``has_repeats``.
    """
    texts_df = docs.select(corpus.doc_id(), corpus.text())

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["unique"],
            batch["repeated"],
        )
        results = [
            _remove_duplicate_spans(
                text,
                chunker,
                _list_scalar_to_numpy(unique),
                _list_scalar_to_numpy(repeated),
            )
            for text, unique, repeated in rows
        ]
        return dict(
            zip(
                ("text", "removed_spans", "removed_chars", "repeated_chars"),
                map(list, zip(*results)),
            )
        )

    annotated_df = corpus.join_document_attributes(
        texts_df, _find_first_occurrences(texts_df, chunker), "first"
    )
    schema = (
        "doc_id long, text string, removed_spans array<struct<start: long, end: long>>,"
        " removed_chars long, repeated_chars long"
    )
    deduplicated_df = map_slices(
        annotated_df.select("doc_id", "text", "first.unique", "first.repeated"),
        deduplicate_batch,
        schema,
    )
    return deduplicated_df.withColumn("has_repeats", col("repeated_chars") > 0)


def _find_first_occurrences(texts_df: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each document's first-occurrence span indices, split into ``unique`` and ``repeated``.

    Listing the spans to keep rather than those to remove takes two aggregations and no join on digest. This
    avoids skew: even a passage shared by a third of the corpus produces only one row per task.
    """

    def hash_spans(batch: pa.RecordBatch) -> Columns:
        digests, span_counts = [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            starts, ends = chunker.spans(text)
            digests += [
                xxhash.xxh3_64_digest(text[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            span_counts.append(len(starts))
        return {
            "digests": pa.ListArray.from_arrays(
                lengths_to_offsets(span_counts),
                np.frombuffer(b"".join(digests), np.int64),
            )
        }

    schema = "doc_id long, text_key long, digests array<long>"
    digests_df = map_slices(texts_df.select("*", corpus.text_key()), hash_spans, schema)
    spans_df = digests_df.select(
        *corpus.IDENTITY, posexplode("digests").alias("number", "digest")
    )
    sort_key = struct(col("doc_id").isNull(), *corpus.IDENTITY, "number")
    first_occurrences_df = spans_df.groupBy("digest").agg(
        F.min(sort_key).alias("first"), (count("*") > 1).alias("recurs")
    )
    return first_occurrences_df.groupBy("first.doc_id", "first.text_key").agg(
        collect_list(when(~col("recurs"), col("first.number"))).alias("unique"),
        collect_list(when(col("recurs"), col("first.number"))).alias("repeated"),
    )


def _list_scalar_to_numpy(scalar: pa.ListScalar) -> np.ndarray:
    return scalar.values.to_numpy() if scalar.is_valid else np.empty(0, np.int32)


def _remove_duplicate_spans(
    text: bytes,
    chunker: Chunker,
    unique_indices: np.ndarray,
    repeated_indices: np.ndarray,
) -> tuple:
    starts, ends = chunker.spans(text)
    if len(unique_indices) == len(starts):
        return text, [], 0, 0

    def build_coverage_mask(excluded_indices: np.ndarray) -> np.ndarray:
        start_counts, end_counts = (
            np.bincount(np.delete(offsets, excluded_indices), minlength=len(text) + 1)
            for offsets in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    data = np.frombuffer(text, np.uint8)
    is_char_start = data >> 6 != 2
    is_repeated = build_coverage_mask(unique_indices)
    is_removed = build_coverage_mask(np.concatenate([unique_indices, repeated_indices]))
    removed_starts, removed_ends = find_runs(is_removed[is_char_start])
    return (
        data[~is_removed].tobytes(),
        list(zip(removed_starts.tolist(), removed_ends.tolist())),
        int((removed_ends - removed_starts).sum()),
        int(np.count_nonzero(is_repeated & is_char_start)),
    )


def _is_window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Flag each value that is the minimum of some sliding window, i.e. equals the largest of its windows' minima."""
    if len(values) < width:
        return np.zeros(len(values), bool)
    padding = np.zeros(width - 1, values.dtype)
    minima = np.concatenate(
        [padding, _sliding_window_reduce(np.minimum, values, width), padding]
    )
    return _sliding_window_reduce(np.maximum, minima, width) == values


def _sliding_window_reduce(
    reduce_fn: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values
