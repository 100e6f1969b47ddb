"""Tests for secret detection using known patterns and Markov models. All keys and passwords here are fake."""

from __future__ import annotations

import random
import string

import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.brute_force import find_known_secrets
from tests.llm.invented import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from wardcast.llm.queries import secret_findings
from wardcast.llm.secret_scan import (
    MIN_LOG_RATIO,
    RANDOM_KIND,
    RandomnessModel,
    generate_labelled_samples,
    redact,
    scan,
)
from wardcast.runtime import create_small_df

HEX_KEY = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP23" * 2
RANDOM_KEY = "qX7vR2mK9pZw4TbH8nLc5YdJ"


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    return RandomnessModel.train(
        generate_labelled_samples(
            documents(spark, [(seed, generate_text(seed)) for seed in range(150)])
        )
    )


def scan_secret_spans(spark, model, texts: list[str]) -> list[list[tuple]]:
    rows = scan(documents(spark, enumerate(texts)), model).orderBy("doc_id").collect()
    return [[span[:3] for span in row.spans] for row in rows]


def test_spans_match_hand_computed_offsets(spark, model):
    expected = {
        f'\U0001f3e5 Token = "{HEX_KEY}"': [("assign", 11, 43), ("hex", 11, 43)],
        f"api_key:{ACCESS_KEY}.": [("assign", 8, 29), ("access", 8, 28)],
        "password=short passwd='longer": [("assign", 23, 29)],
        "token=token=abcdef": [("assign", 6, 18)],
        "to\u212aen=abcdefg \u017fecret=abcdefg": [],
        f"see {RANDOM_KEY} and 4000123412341234": [(RANDOM_KIND, 4, 28)],
    }
    assert scan_secret_spans(spark, model, list(expected)) == list(expected.values())


def test_known_patterns_match_brute_force_on_fuzzed_input(spark, model):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "secret",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "é",
        "AKIA",
        "ABCDEF12",
        HEX_KEY[:12],
        "\n",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    actual = [
        [span for span in spans if span[0] != RANDOM_KIND]
        for spans in scan_secret_spans(spark, model, texts)
    ]
    assert actual == [find_known_secrets(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits, string.ascii_uppercase + "234567", HEX_KEY],
)
def test_unseen_random_strings_are_flagged(model, alphabet):
    rng = random.Random(2)
    assert (
        model.log_ratio(["".join(rng.choices(alphabet, k=24)) for _ in range(500)])
        > MIN_LOG_RATIO
    ).mean() > 0.97


def test_unseen_identifiers_are_not_flagged(model):
    phrases = [generate_text(seed, 4) for seed in range(1_000, 1_300)]
    styles = (
        lambda text: text.title().replace(" ", ""),
        lambda text: text.upper().replace(" ", "_") + "_2",
    )
    assert (
        model.log_ratio([style(phrase) for phrase in phrases for style in styles])
        > MIN_LOG_RATIO
    ).mean() < 0.01


def test_model_learns_from_training_labels(spark):
    samples = [("xyxyxyxy", True), ("abababab", False)] * 50 + [
        (None, True),
        ("", False),
        ("é", None),
    ]
    trained_model = RandomnessModel.train(
        create_small_df(spark, samples, "token string, is_secret boolean")
    )
    secret_score, non_secret_score = trained_model.log_ratio(["yxyxyx", "bababa"])
    assert secret_score > 0 > non_secret_score


def test_detects_secret_at_end_of_long_text(spark, model):
    start = len(LONG_TEXT) + 1
    assert scan_secret_spans(spark, model, [f"{LONG_TEXT} {ACCESS_KEY}"]) == [
        [("access", start, start + 20)]
    ]


def test_edge_case_rows(odd_docs):
    actual = scan(odd_docs, RandomnessModel.train(generate_labelled_samples(odd_docs)))
    assert_same_rows(actual, [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS])


def test_scan_with_untrained_model_detects_only_known_patterns(spark, no_docs):
    untrained_model = RandomnessModel.train(generate_labelled_samples(no_docs))
    assert scan(no_docs, untrained_model).collect() == []
    assert scan_secret_spans(spark, untrained_model, [f"{HEX_KEY} {RANDOM_KEY}"]) == [
        [("hex", 0, 32)]
    ]


def test_findings_list_full_matches_sorted_by_start_offset(spark, tmp_path):
    rows = [(1, f"{HEX_KEY} token = {HEX_KEY}"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_findings(spark, str(tmp_path)).select("doc_id", "spans")
    assert_same_rows(actual, [(1, "hex:0:32,assign:33:73,hex:41:73"), (2, "")])


def test_redaction_masks_each_secret_once_and_preserves_key_name(spark, model):
    expected = {
        f'\U0001f3e5 Token = "{HEX_KEY}" ok': '\U0001f3e5 Token = "<secret>" ok',
        f"{ACCESS_KEY} and {RANDOM_KEY}": "<secret> and <secret>",
        f"api_key:{ACCESS_KEY}.tail end": "api_key:<secret> end",
        f"{LONG_TEXT} {HEX_KEY}": f"{LONG_TEXT} <secret>",
        "password=short": "password=short",
    }
    redacted = redact(
        create_small_df(
            spark, [(text, len(text)) for text in expected], "text string, n_chars int"
        ),
        model,
    )
    assert_same_rows(redacted, [(text, len(text)) for text in expected.values()])
    assert "Exchange" not in get_physical_plan(redacted)


def test_redaction_leaves_edge_case_rows_unchanged(odd_docs, no_docs, model):
    assert_same_rows(
        redact(odd_docs, model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS],
    )
    assert redact(no_docs, model).collect() == []
