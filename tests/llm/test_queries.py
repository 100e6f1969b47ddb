"""Tests that check each corpus query on the sample tables against an independently computed result."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.brute_force import auroc
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.test_packing import get_validated_sequence_lengths
from tests.llm.test_substring_dedup import deduplicate_sequentially
from wardcast.llm import corpus, queries, queries_sql


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(sql: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(read(sample_dir, "documents", "doc_id", "text"))


def test_repeated_passages(spark, sample_dir, texts):
    actual = queries.repeated_passages(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual], deduplicate_sequentially(list(texts.items()))
    )

    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in texts.items():
        words = text.split(" ")
        for start in range(len(words) - 50):
            doc_ids_by_ngram[hash(tuple(words[start : start + 51]))].add(doc_id)
    overlapping_doc_ids = {
        doc_id for ids in doc_ids_by_ngram.values() if len(ids) > 1 for doc_id in ids
    }
    assert overlapping_doc_ids and overlapping_doc_ids <= {
        row.doc_id for row in actual if row.has_repeats
    }


def test_near_duplicate_groups(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", first_id)
        for doc_id, fingerprint, first_id in brute_force.simhash_clusters(texts.items())
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_packing_layout(spark, sample_dir, texts):
    chunks = queries.packing_layout(spark, sample_dir).orderBy("start").collect()
    packed_token_counts = Counter()
    for chunk in chunks:
        ids = np.array([*brute_force.token_ids(texts[chunk.doc_id]), 2], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            packed_token_counts[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == {
        doc_id: len(brute_force.token_ids(text)) + 1 for doc_id, text in texts.items()
    }
    assert np.mean(get_validated_sequence_lengths(chunks, 4096)) > 0.99 * 4096


def test_benchmark_contamination(spark, sample_dir, texts):
    def split_words(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    items = {
        item_id: split_words(text)
        for item_id, text in read(sample_dir, "benchmark", "item_id", "text")
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(actual) == len(texts) and any(row.contaminated for row in actual)
    for row in actual:
        doc_words = split_words(texts[row.doc_id])
        normalised_text = " ".join(doc_words)
        assert (row.similarity == 1) == any(
            " ".join(item) in normalised_text for item in items.values()
        )
        assert not row.contaminated or row.score == brute_force.smith_waterman(
            items[row.item_id], doc_words
        )


def test_toxicity_of_held_out_documents(spark, sample_dir, texts):
    actual = queries.toxicity_scores(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in texts],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )

    labels = dict(read(sample_dir, "labels", "doc_id", "toxic"))
    held_out_pairs = [
        (labels[row.doc_id], row.score)
        for row in actual
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_score = np.array(held_out_pairs).T
    assert auroc(y_true, y_score) > 0.9 and ((y_score >= 0.5) == y_true).mean() > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs = corpus.read_documents(spark, small_dir)
    labels = corpus.read_table(spark, small_dir, "labels")
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    baseline_model, flipped_model = (
        queries.train_toxicity(docs, labels_df)
        for labels_df in (labels, flipped_labels)
    )
    np.testing.assert_allclose(
        baseline_model.cues.log_odds, flipped_model.cues.log_odds
    )
    np.testing.assert_allclose(baseline_model.weights, flipped_model.weights, atol=1e-5)


def test_secret_findings(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = brute_force.find_known_secrets(text, whole_matches=True)
        kind_counts = Counter(kind for kind, *_ in spans)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
                serialised_spans,
                0,
            )
        )
    assert any(row[5] for row in expected)
    assert_same_rows(queries.secret_findings(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir, texts):
    counts = [
        (doc_id, len(text.encode()), len(brute_force.token_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 2048) for row in counts],
    )


def test_texts_without_boilerplate(spark, sample_dir, texts):
    doc_frequencies = Counter(
        line for text in set(texts.values()) for line in set(text.split("\n"))
    )
    recurring_lines = [
        line.split()
        for line, count in doc_frequencies.items()
        if count >= 10 and line.split()
    ]

    def is_similar(tokens: list[str], reference: list[str]) -> bool:
        return (
            len(tokens) == len(reference)
            and np.mean(np.array(tokens) == np.array(reference)) >= 0.6
        )

    actual = queries.texts_without_boilerplate(spark, sample_dir).collect()
    assert recurring_lines and len(actual) == len(texts)
    for row in actual:
        dropped_lines = Counter(texts[row.doc_id].split("\n")) - Counter(
            row.text.split("\n")
        )
        assert dropped_lines.total() == row.n_dropped_lines
        assert all(
            any(is_similar(line.split(), reference) for reference in recurring_lines)
            for line in dropped_lines
        )
        assert not any(line.split() in recurring_lines for line in row.text.split("\n"))


def test_url_verdicts(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir)
    rule_verdicts = actual.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        rule_verdicts,
        run_duckdb_query(queries_sql.URL_RULE_VERDICTS_SQL, sample_dir, "pages"),
    )
    assert actual.filter(
        "rule IS NULL AND NOT verdict <=> if(bad_share_low > 0.5, 'block', 'allow')"
    ).isEmpty()


def test_exact_duplicates(spark, sample_dir):
    expected = run_duckdb_query(
        queries_sql.EXACT_DUPLICATES_SQL, sample_dir, "documents"
    )
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)
