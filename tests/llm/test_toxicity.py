"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.invented import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from wardcast.llm import characters, deobfuscation, toxicity
from wardcast.llm.toxicity import ToxicityModel
from wardcast.runtime import materialise, create_small_df

INSULTS = ["blortish", "snivelo", "grottle", "wastrix"]


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 60)} {' '.join(random.Random(seed).sample(INSULTS, 2))} {generate_text(seed + 5_000, 60)}"


def labels(spark, rows: list[tuple]):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark,
        [
            (
                doc_id,
                generate_text(doc_id) if doc_id % 8 else generate_toxic_text(doc_id),
            )
            for doc_id in range(400)
        ],
    )
    return docs, labels(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def model(training) -> ToxicityModel:
    return ToxicityModel.train(*training)


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    expected = {
        "bl0r71sh": "blortish",
        "$n!v3l0 ba": "snivelo ba",
        "bada w a s t r i x bada": "bada wastrix bada",
        "w.a.s.t.r.i.x, s-n-1-v-e-l-o": "wastrix, snivelo",
        "blooooortishhh": "blortish",
        "gr*ttle": "grottle",
        "W\u0430STR\u200bÍX": "wastrix",
        "Grottle, bada: 555-0100.": "grottle, bada: 555-0100.",
        "": "",
    }
    restored = deobfuscation.deobfuscate_texts(
        documents(spark, enumerate(expected)), model.deobfuscator
    )
    assert_same_rows(restored, enumerate(expected.values()))


@pytest.mark.parametrize(
    "gap",
    ["....", "     ", " -- ", "_" * 300],
    ids=["dots", "spaces", "dashes", "very long"],
)
def test_removes_letter_separators_of_any_length(model, gap):
    restored = model.deobfuscator.restore(
        pa.array([f"bada {gap.join(word)} bada" for word in INSULTS])
    )
    assert characters.decode(restored).splitlines() == [
        f"bada {word} bada" for word in INSULTS
    ]


def test_merges_multi_letter_word_fragments(model):
    expected = {
        "blor tish": "blortish",
        "was     trix": "wastrix",
        "gr ott le": "grottle",
        "bl0r 71sh": "blortish",
    }
    restored = model.deobfuscator.restore(pa.array(list(expected)))
    assert characters.decode(restored).splitlines() == list(expected.values())
    assert (
        model.score_texts(
            pa.array([f"{generate_text(7)} blor tish was trix {generate_text(8)}"])
        )[0]
        > 0.5
    )


def test_does_not_merge_plain_words_numbers_or_adjacent_texts(model):
    texts = [
        generate_toxic_text(1_000),
        "blor",
        "tish",
        "",
        "w....",
        "a",
        "wastrix 10 bada",
        "bada......bada",
    ]
    assert (
        characters.decode(model.deobfuscator.restore(pa.array(texts))).splitlines()
        == texts
    )


def test_spaced_out_letters_are_not_merged_into_adjacent_word(spark):
    deobfuscator = deobfuscation.Deobfuscator.train(
        documents(spark, [(1, "badas nivelo " * 200 + "bada snivelo " * 20)])
    )
    assert (
        characters.decode(deobfuscator.restore(pa.array(["bada s.n.i.v.e.l.o"])))
        == "bada snivelo\n"
    )


def test_preserves_accents_seen_in_training_corpus(spark):
    deobfuscator = deobfuscation.Deobfuscator.train(
        documents(spark, [(1, "año ano bada " * 200)])
    )
    assert (
        characters.decode(deobfuscator.restore(pa.array(["AÑO ano bádà"])))
        == "año ano bada\n"
    )


@pytest.mark.parametrize("window", ["b1o7", "s n 1", "a$$!", "looo.l", "v*l|"])
def test_viterbi_finds_minimum_cost_path(model, window):
    def compute_path_cost(path: tuple) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        for word in re.findall("[a-z]+", "".join(candidate for candidate, _ in path)):
            symbols = [0, 0, 0, *(ord(letter) - ord("a") + 1 for letter in word), 0]
            ngram_ids = (
                np.ravel_multi_index(symbols[start : start + 4], (28,) * 4)
                for start in range(len(word) + 1)
            )
            total += sum(model.deobfuscator.costs[ngram_id] for ngram_id in ngram_ids)
        return total

    best_path = min(
        product(*deobfuscation.build_lattice(window)), key=compute_path_cost
    )
    assert model.deobfuscator.read(window) == "".join(
        candidate for candidate, _ in best_path
    )


def test_language_model_probabilities_sum_to_one(model):
    np.testing.assert_allclose(
        np.exp(-np.array(model.deobfuscator.costs)).reshape(-1, 28).sum(axis=1)[1:], 1
    )


def test_classifies_unseen_texts_even_when_obfuscated(model):
    leet = str.maketrans("oiea", "0134")
    toxic_texts = [generate_toxic_text(seed) for seed in range(1_000, 1_050)]
    toxic_texts += [
        f"{generate_text(7)} {word.translate(leet)} {generate_text(8, 9)} {' '.join(INSULTS[0])}."
        for word in INSULTS[1:]
    ]
    assert model.score_texts(pa.array(toxic_texts)).min() > 0.5
    assert (
        model.score_texts(
            pa.array([generate_text(seed, seed % 300) for seed in range(2_000, 2_300)])
        ).max()
        < 0.5
    )


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = pa.array(
        [generate_toxic_text(1), generate_text(1), "bl0r71sh w a s t r i x", ""]
    )
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    np.testing.assert_array_equal(
        loaded_model.score_texts(texts), model.score_texts(texts)
    )


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.score_texts(
            pa.array([f"{generate_text(1, 20_000)} {' '.join(INSULTS)}"])
        )[0]
        > 0.5
    )


def test_toxic_near_duplicates_do_not_bias_benign_words(spark, training):
    docs, labels_df = training
    duplicate_docs = documents(
        spark, [(1_000 + i, f"{generate_toxic_text(777)} {i}") for i in range(20)]
    )
    duplicate_labels = labels(spark, [(1_000 + i, 1) for i in range(20)])
    trained_model = ToxicityModel.train(
        docs.union(duplicate_docs), labels_df.union(duplicate_labels)
    )
    assert trained_model.score_texts(pa.array([generate_text(777, 60)]))[0] < 0.5


def test_training_sample_respects_limit_with_duplicate_ids(spark):
    docs = documents(spark, [(seed % 3, generate_text(seed)) for seed in range(30)])
    assert (
        toxicity._select_training_examples(
            docs, labels(spark, [(0, 1), (1, 0), (2, 0)]), limit=2
        ).count()
        == 2
    )


def test_max_cues_keeps_most_predictive_words(training):
    small_model = ToxicityModel.train(*training, max_cues=len(INSULTS))
    assert len(small_model.cues.words) == len(INSULTS)
    assert (
        small_model.score_texts(
            pa.array([generate_toxic_text(seed) for seed in range(1_000, 1_020)])
        ).min()
        > 0.5
    )


def test_edge_case_rows(spark, model, odd_docs):
    scores = toxicity.score(odd_docs, model).collect()
    assert_same_rows(
        [(row.doc_id, 0 <= row.score < 0.5) for row in scores],
        [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS],
    )
    docs = materialise(
        odd_docs.unionByName(
            documents(spark, [(4, generate_toxic_text(1))] * 2),
            allowMissingColumns=True,
        )
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_same_rows(
        filtered_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(
    "known",
    [[], [(4, 1), (4, 0), (5, None), (None, 1), (1, 1), (2, 0)]],
    ids=["none", "odd"],
)
def test_uninformative_labels_drop_no_documents(spark, odd_docs, known):
    assert toxicity.drop_toxic(
        odd_docs, ToxicityModel.train(odd_docs, labels(spark, known))
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_input(spark, no_docs):
    assert (
        toxicity.score(
            no_docs, ToxicityModel.train(no_docs, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
