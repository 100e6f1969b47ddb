"""Test alignment against a reference Smith-Waterman implementation, and contamination detection on synthetic data."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.brute_force import smith_waterman
from tests.llm.invented import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardcast.llm import decontamination
from wardcast.llm.alignment import align
from wardcast.llm.decontamination import (
    ContaminationCriteria,
    build_contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from wardcast.runtime import create_small_df

BENCHMARK_ITEM = generate_text(1, 40).split()
COMMON_PHRASE = "which of the following is"

CONTAMINATED_VARIANTS = {
    "verbatim": BENCHMARK_ITEM,
    "restyled": [f"{word.upper()}," for word in BENCHMARK_ITEM],
    "words replaced": [
        "other" if i % 4 == 3 else word for i, word in enumerate(BENCHMARK_ITEM)
    ],
    "words added": [
        f"{word} also" if i % 5 == 0 else word for i, word in enumerate(BENCHMARK_ITEM)
    ],
    "words left out": [word for i, word in enumerate(BENCHMARK_ITEM) if i % 6],
    "halves swapped": BENCHMARK_ITEM[20:] + BENCHMARK_ITEM[:20],
}
CLEAN_VARIANTS = {
    "a few words": BENCHMARK_ITEM[5:12],
    "same words backwards": BENCHMARK_ITEM[::-1],
    "stock phrase": COMMON_PHRASE.split(),
}


def items(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def report(spark) -> dict:
    variants = (
        CONTAMINATED_VARIANTS
        | CLEAN_VARIANTS
        | {f"leak {i}": generate_text(3, 20).split() for i in range(60)}
    )
    passages = enumerate(map(" ".join, variants.values()))
    rows = [
        (
            doc_id,
            f"{generate_text(100 + doc_id, 300)} {passage} {generate_text(900 + doc_id)}",
        )
        for doc_id, passage in passages
    ]
    benchmark = items(
        spark,
        [
            (1, " ".join(BENCHMARK_ITEM)),
            (2, f"{COMMON_PHRASE} {generate_text(2, 9)}"),
            (3, generate_text(3, 20)),
        ],
    )
    return dict(
        zip(
            variants,
            build_contamination_report(documents(spark, rows), benchmark)
            .orderBy("doc_id")
            .collect(),
        )
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_returns_optimal_score_and_span(item, passage):
    result = align(np.array(item), np.array(passage))
    assert (
        result.score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[result.start : result.end])
    )


@pytest.mark.parametrize("kind", CONTAMINATED_VARIANTS)
def test_contaminated_variant_is_flagged_with_alignment_score(report, kind):
    words = " ".join(CONTAMINATED_VARIANTS[kind]).lower().replace(",", "").split()
    assert report[kind][1:5] == (True, 1, 1, smith_waterman(BENCHMARK_ITEM, words))


def test_exact_match_reports_similarity_and_word_offsets(report):
    assert report["verbatim"][5:] == (1.0, 300, 340)


@pytest.mark.parametrize("kind", CLEAN_VARIANTS)
def test_incidental_overlap_is_not_flagged(report, kind):
    assert report[kind][1:] == (False, 0, None, None, None, None, None)


def test_detects_item_with_high_document_frequency(report):
    assert {report[f"leak {i}"].item_id for i in range(60)} == {3}


def test_document_containing_entire_benchmark_is_aligned_in_short_passages(spark):
    lengths = [(10, 25, 60)[item_id % 3] for item_id in range(600)]
    texts = [
        generate_text(5_000 + item_id, length) for item_id, length in enumerate(lengths)
    ]
    docs = documents(spark, [(1, "\n".join(texts))])
    benchmark = items(spark, list(enumerate(texts)))
    end_offsets = np.cumsum(lengths).tolist()
    expected = [
        (item_id, 1.0, end - length, end)
        for item_id, (length, end) in enumerate(zip(lengths, end_offsets))
    ]
    assert_same_rows(
        find_benchmark_matches(docs, benchmark).select(
            "item_id", "similarity", "first_word", "end_word"
        ),
        expected,
    )

    seeds = decontamination._select_seed_ngrams(
        docs, decontamination._deduplicate_items(benchmark), ContaminationCriteria()
    )
    passages = decontamination._extract_candidate_passages(
        docs, seeds, ContaminationCriteria().seed_words
    ).collect()
    assert (
        max(len(np.frombuffer(passage.words, "<u4")) for passage in passages)
        < sum(lengths) / 10
    )


def test_duplicate_items_are_counted_but_aligned_once(spark):
    benchmark = items(
        spark,
        [
            (item_id, f"{generate_text(1, 30)}{'?' * item_id}")
            for item_id in range(5, 305)
        ],
    )
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(100 + doc_id)} {generate_text(1, 30)}")
            for doc_id in range(20)
        ],
    )
    matches_df = find_benchmark_matches(docs, benchmark).select(
        "doc_id", "item_id", "n_items", "similarity"
    )
    assert_same_rows(matches_df, [(doc_id, 5, 300, 1.0) for doc_id in range(20)])


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    edge_items = [
        (7, generate_text(4)),
        (7, generate_text(4)),
        (8, generate_text(4)),
        (None, suffix),
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    benchmark = items(spark, edge_items)
    matches_by_text = {generate_text(4): (True, 2, 7), LONG_TEXT: (True, 1, None)}
    expected = [
        (doc_id, *matches_by_text.get(text, (False, 0, None)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [row[:4] for row in build_contamination_report(odd_docs, benchmark).collect()],
        expected,
    )
    clean_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in EDGE_CASE_ROWS
        if row[1] not in matches_by_text
    ]
    assert_same_rows(drop_contaminated(odd_docs, benchmark), clean_rows)


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert (
        build_contamination_report(
            no_docs, items(spark, [(1, generate_text(1))])
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(documents(spark, [(1, generate_text(1))]), items(spark, [])),
        [(1, generate_text(1))],
    )
