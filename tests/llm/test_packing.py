"""Tests for histogram-based sequence packing and the round trip from texts through sequences to token ids."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.brute_force import token_ids
from tests.llm.invented import EDGE_CASE_ROWS, documents, generate_text
from wardcast.llm import packing
from wardcast.llm.queries import load_production_tokenizer

END, PAD = 2, 70_000


def get_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def get_validated_sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that sequence ids and offsets are contiguous and lengths fit the capacity."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_shortest_pack_first_assigns_chunks_to_shortest_sequence():
    patterns = packing.shortest_pack_first({8: 1, 6: 2, 3: 1, 2: 2, 1: 1}, capacity=10)
    assert [(pattern.parts, pattern.count) for pattern in patterns] == [
        (((8, 1), (1, 1)), 1),
        (((6, 1), (3, 1)), 1),
        (((6, 1), (2, 2)), 1),
    ]


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12), min_size=1))
def test_plan_allocates_one_slot_per_chunk_at_any_scale(histogram):
    patterns = packing.shortest_pack_first(histogram, 64)
    allocated = Counter()
    for slots in packing.allocate_slots(patterns):
        assert (
            slots.first_rank == allocated[slots.length]
            and slots.first_offset + slots.copies * slots.length <= 64
        )
        allocated[slots.length] = slots.end_rank
    assert allocated == histogram and len(patterns) <= 2 * len(histogram)


def test_packing_skewed_lengths_is_efficient_and_order_independent(spark):
    chunks = spark.range(6_000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 > 0, 7, 1 + id % 100) AS length"
    )
    packed = packing.pack(chunks, capacity=128).collect()
    lengths = get_validated_sequence_lengths(packed, 128)
    assert len(packed) == 6_000 and sum(lengths) > 0.96 * 128 * len(lengths)
    assert_same_rows(packing.pack(chunks.repartition(5), capacity=128), packed)


def test_sequences_round_trip_document_token_ids(spark):
    rows = [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(25)]
    packed = packing.pack(
        packing.cut(
            documents(spark, rows), load_production_tokenizer(), END, capacity=48
        ),
        capacity=48,
    )
    sequences = {
        row.sequence_id: row
        for row in packing.sequences(packed, PAD, capacity=48).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in packed.orderBy("start").collect():
        reconstructed[chunk.doc_id] += get_token_ids(sequences[chunk.sequence_id])[
            chunk.offset : chunk.offset + chunk.length
        ]
    assert reconstructed == {doc_id: [*token_ids(text), END] for doc_id, text in rows}


@pytest.mark.parametrize(("words", "padding"), [(2, 3), (3, 0), (4, 1)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    chunks = packing.cut(
        documents(spark, [(1, "a " * words)], 1),
        load_production_tokenizer(),
        END,
        capacity=6,
    )
    [sequence] = packing.sequences(
        packing.pack(chunks, capacity=6), PAD, capacity=6
    ).collect()
    assert get_token_ids(sequence) == token_ids("a") * words + [END] + [PAD] * padding
    assert sequence.piece_lengths == [words + 1]


def test_edge_case_rows(odd_docs):
    packed = packing.pack(
        packing.cut(odd_docs, load_production_tokenizer(), END)
    ).collect()
    tokenized_docs = [
        (doc_id, [*token_ids(text), END]) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 4096])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        [
            (chunk.doc_id, chunk.start, chunk.doc_tokens, get_token_ids(chunk))
            for chunk in packed
        ],
        expected,
    )
    assert sum(get_validated_sequence_lengths(packed, 4096)) == sum(
        len(ids) for _, ids in tokenized_docs
    )


def test_empty_input(no_docs):
    assert (
        packing.pack(packing.cut(no_docs, load_production_tokenizer(), END)).collect()
        == []
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 ids"):
        packing.pack(
            spark.range(1).selectExpr("id AS doc_id", "0L AS start", "9L AS length"),
            capacity=8,
        )
