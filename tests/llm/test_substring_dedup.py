"""Tests for content-defined chunking and substring deduplication."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.invented import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from wardcast.llm.substring_dedup import (
    GEAR_TABLE,
    Chunker,
    gear_hashes,
    deduplicate_substrings,
)

CHUNKER = Chunker()
PASSAGE = generate_text(1, 60)


def get_chunks(text: str) -> list[bytes]:
    return [
        text.encode()[start:end] for start, end in zip(*CHUNKER.spans(text.encode()))
    ]


def deduplicate_sequentially(rows: list[tuple]) -> list[tuple]:
    """Return the rows in doc_id order, with every previously seen span removed from their texts."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = text.encode()
        keep_mask = np.ones(len(data), bool)
        for start, end in zip(*CHUNKER.spans(data)):
            keep_mask[start:end] &= data[start:end] not in seen
            seen.add(data[start:end])
        results.append(
            (doc_id, np.frombuffer(data, np.uint8)[keep_mask].tobytes().decode())
        )
    return results


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(PASSAGE.encode(), np.uint8)
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 2) + int(GEAR_TABLE[byte])) % 2**32)
    assert gear_hashes(data).tolist() == expected[1:]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2_000)
    before = get_chunks(text)
    after = get_chunks(f"new {text[:5_000]} words {text[5_000:]}")
    assert len(before) > 200 and len(set(before) - set(after)) <= 12


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.text(max_size=90),
    st.text("ab é漢\U0001f3e5", min_size=272, max_size=280),
    st.text(max_size=90),
)
def test_long_duplicate_passage_is_detected_at_any_offset(prefix, passage, suffix):
    text = prefix + passage + suffix
    assert set(get_chunks(text)) & set(get_chunks(f"{PASSAGE}{passage}{PASSAGE[::-1]}"))
    assert np.diff(CHUNKER.cuts(text.encode())).max() <= CHUNKER.max_chunk_bytes
    assert all(
        len(span) >= CHUNKER.min_bytes and span.decode() for span in get_chunks(text)
    )


def generate_short_words(max_word_length: int) -> str:
    return " ".join(
        word[:max_word_length] for word in generate_text(max_word_length, 51).split()
    )


@pytest.mark.parametrize("letters", [1, 2, 3, 4])
def test_short_word_passage_is_detected_at_any_offset(letters):
    passage = generate_short_words(letters)
    assert len(passage) < CHUNKER.sure_bytes
    passage_chunks = get_chunks(passage)
    assert len(passage_chunks) == len(set(passage_chunks))
    for seed in range(300):
        assert set(passage_chunks) & set(
            get_chunks(
                f"{generate_text(seed + 100, seed % 40)} {passage}\n{generate_text(seed + 500, seed % 7)}"
            )
        )


def test_keeps_only_first_occurrence_of_short_word_passage(spark):
    passage = generate_short_words(1)
    unchanged_rows = [(1, passage), (2, passage[2:]), (3, generate_short_words(2))]
    docs = documents(
        spark,
        [*unchanged_rows, (4, f"{generate_text(40)} {passage} {generate_text(41)}")],
    )
    assert_same_rows(
        deduplicate_substrings(docs).select("doc_id", "text"),
        [*unchanged_rows, (4, f"{generate_text(40)}  {generate_text(41)}")],
    )


def test_keeps_shared_passage_only_in_first_document(spark):
    rows = [
        (
            doc_id,
            f"é {generate_text(100 + doc_id, doc_id)} {PASSAGE} {generate_text(200 + doc_id)}",
        )
        for doc_id in range(30)
    ]
    rows += [
        (40, f"{generate_text(40)} {PASSAGE[:120]} {generate_text(41)}"),
        (41, f"{generate_text(42)} again {generate_text(42)}"),
    ]
    actual = {
        row.doc_id: row
        for row in deduplicate_substrings(documents(spark, rows)).collect()
    }
    assert_same_rows(
        [row[:2] for row in actual.values()], deduplicate_sequentially(rows)
    )

    assert (
        actual[0].removed_chars == 0
        and actual[0].has_repeats
        and not actual[40].has_repeats
    )
    assert actual[41].removed_spans[0].start > len(generate_text(42))
    for doc_id, text in rows[1:30]:
        [(start, end)] = actual[doc_id].removed_spans
        assert (
            actual[doc_id].text == text[:start] + text[end:]
            and actual[doc_id].removed_chars == end - start
        )
        assert PASSAGE[100:-100] in text[start:end]


def test_edge_case_rows(odd_docs):
    duplicate_rows = [(6, generate_text(5)), (None, generate_text(4))]
    expected = [
        (doc_id, "" if (doc_id, text) in duplicate_rows else text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert (9, LONG_TEXT) in expected
    assert_same_rows(
        deduplicate_substrings(odd_docs).select("doc_id", "text"), expected
    )


def test_empty_input(no_docs):
    assert deduplicate_substrings(no_docs).collect() == []


def test_rejects_max_chunk_bytes_above_min_bytes():
    with pytest.raises(ValueError, match="max_chunk_bytes"):
        Chunker(min_bytes=32, max_chunk_bytes=64)
