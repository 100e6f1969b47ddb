"""Packing tokenised documents into fixed-capacity training sequences with shortest-pack-first histogram packing.

The packing plan is computed from the histogram of piece lengths, which has at most ``capacity`` rows regardless
of corpus size (Krell et al. 2021, "Efficient sequence packing without cross-contamination"). The plan
allocates slots for each length; each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardcast.llm import corpus
from wardcast.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_slices,
    offsets_to_segment_ids,
)
from wardcast.llm.tokenizing import TOKEN_DTYPE, Tokenizer
from wardcast.runtime import collect_at_most, create_small_df

SEQUENCE_CAPACITY = 4096


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences; ``parts`` holds (piece length, number of pieces) pairs."""

    fill: int
    parts: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        *leading_parts, (last_length, n_pieces) = self.parts
        parts = (
            (*leading_parts, (length, n_pieces + 1))
            if last_length == length
            else (*self.parts, (length, 1))
        )
        return PackingPattern(self.fill + length, parts, count)


class SlotRange(NamedTuple):
    """Slots in consecutive sequences for a rank range of same-length pieces, with ``copies`` pieces per sequence."""

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def cut(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split it into pieces only if it exceeds ``capacity``.

    Every row is tokenised regardless of its id, so duplicate rows produce duplicate pieces. A null or empty
    text produces only the EOS token, empty input produces empty output, and other columns are ignored.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (binary, little-endian unsigned 32-bit).
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids, token_offsets = broadcast_tokenizer.value.encode(batch["text"])
        token_ids = np.insert(token_ids, token_offsets[1:], eos_id)
        doc_lengths = np.diff(token_offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(
        docs.select(corpus.doc_id(), corpus.text()), tokenize_and_split, schema
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece from ``cut`` a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    The assignment depends only on ``doc_id``, ``start`` and ``length``; ties on all three are broken
    arbitrarily. Other columns are passed through without being sorted.
    """
    indexed_pieces = corpus.materialize_with_row_id(
        pieces.select(struct("*").alias("piece"))
    )
    keys = indexed_pieces.select(
        "row_id", "piece.doc_id", "piece.start", "piece.length"
    )
    histogram = dict(
        collect_at_most(keys.groupBy("length").count(), capacity, "piece lengths")
    )
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} ids")
    assignments = _join_pieces_to_slots(
        keys, histogram, list(allocate_slots(shortest_pack_first(histogram, capacity)))
    )
    assigned_pieces = indexed_pieces.join(assignments.hint("shuffle_hash"), "row_id")
    piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return assigned_pieces.select(piece.alias("piece")).select("piece.*")


def sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assemble packed pieces into ``sequence_id``, ``piece_lengths`` (for attention masks) and ``ids`` (as in ``cut``).

    Each sequence is padded to ``capacity``, unless its length is a power of two and it can be batched as is.
    """
    grouped_pieces = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("fill"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = (
        when(bit_count("fill") == 1, col("fill")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return grouped_pieces.select(
        "sequence_id",
        col("pieces.length").alias("piece_lengths"),
        padded_ids.alias("ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack lengths in descending order into the least-filled sequences, opening new ones when they do not fit."""
    patterns: list[PackingPattern] = []
    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and patterns and patterns[0].fill + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_unassigned, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            n_unassigned -= n_assigned
        n_full_sequences, remainder = divmod(n_unassigned, capacity // length)
        for n_pieces, count in ((capacity // length, n_full_sequences), (remainder, 1)):
            if n_pieces and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(n_pieces * length, ((length, n_pieces),), count),
                )
    return sorted(patterns, key=lambda pattern: pattern.parts, reverse=True)


def allocate_slots(patterns: list[PackingPattern]) -> Iterator[SlotRange]:
    """Assign sequence ids to each pattern and allocate a rank range for each of its piece lengths.

    Each length adds at most two patterns and each pattern has at most sqrt(2 * capacity) distinct lengths,
    so the output size is bounded by a function of the capacity.
    """
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.parts:
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * pattern.count
            yield SlotRange(
                length, first_rank, next_rank[length], n_pieces, sequence_id, offset
            )
            offset += length * n_pieces
        sequence_id += pattern.count


def _join_pieces_to_slots(
    keys: DataFrame, histogram: Mapping[int, int], slots: list[SlotRange]
) -> DataFrame:
    """Join pieces to slots by rank. Ranks are binned into as many bands as slot ranges, to allow an equi-join."""
    spark = keys.sparkSession
    widths = {
        length: -(-histogram[length] // count)
        for length, count in Counter(s.length for s in slots).items()
    }
    length_rows = [
        (length, math.isqrt(count), widths[length])
        for length, count in histogram.items()
    ]
    band_rows = [
        (*slot, band)
        for slot in slots
        for band in range(
            slot.first_rank // widths[slot.length],
            (slot.end_rank - 1) // widths[slot.length] + 1,
        )
    ]
    lengths = create_small_df(
        spark, length_rows, "length long, shards long, band_width long"
    )
    bands = create_small_df(
        spark,
        band_rows,
        ", ".join(f"{name} long" for name in (*SlotRange._fields, "band")),
    )

    ranked = _rank_within_length(keys.join(broadcast(lengths), "length")).withColumn(
        "band", expr("rank div band_width")
    )
    return (
        ranked.join(broadcast(bands), ["length", "band"])
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row_id",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def _rank_within_length(keys: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, in two stages so no window partition sorts much more than sqrt(n) rows."""
    sharded = keys.withColumn("shard", pmod(xxhash64("doc_id", "start"), col("shards")))
    cumulative_window = Window.partitionBy("length").orderBy("shard")
    offsets = sharded.groupBy("length", "shard").count()
    offsets = offsets.select(
        "length",
        "shard",
        (F.sum("count").over(cumulative_window) - col("count")).alias("before"),
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("doc_id", "start", "row_id")
    )
    return sharded.join(offsets.hint("merge"), ["length", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )
