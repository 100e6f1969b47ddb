"""End-to-end tests for each corpus command using Parquet files. All texts, hosts and credentials are synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.brute_force import token_ids
from tests.llm.invented import generate_text
from tests.llm.test_toxicity import generate_toxic_text
from wardcast.llm import cli
from wardcast.llm.queries import VOCABULARY_FILE
from wardcast.llm.tokenizing import TOKENIZER_DIR_ENV_VAR
from wardcast.runtime import create_small_df


@pytest.fixture
def table(spark, tmp_path) -> Callable:
    table_ids = count()

    def write_table(rows: list[tuple], schema: str = "doc_id long, text string") -> str:
        path = f"{tmp_path}/table-{next(table_ids)}"
        create_small_df(spark, rows, schema).write.parquet(path)
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path_factory) -> Callable:
    def run_command(command: str):
        output_dir = str(tmp_path_factory.mktemp("output"))
        cli.main([*command.split(), "--output", output_dir])
        return spark.read.parquet(output_dir)

    return run_command


def test_drop_copies_deduplicates_across_batches(run, table, tmp_path):
    first_path = table([(1, "one"), (2, "one")])
    second_path = table([(3, "one"), (4, "two")])
    assert_same_rows(
        run(f"drop-copies --input {first_path} --index {tmp_path}/index --delivery a"),
        [(2, "one")],
    )
    assert_same_rows(
        run(f"drop-copies --input {second_path} --index {tmp_path}/index --delivery b"),
        [(4, "two")],
    )


def test_removes_near_duplicates_and_duplicate_passages(run, table):
    docs_path = table(
        [(1, generate_text(1)), (2, generate_text(1)), (3, generate_text(1).upper())]
    )
    assert_same_rows(
        run(f"drop-near-copies --input {docs_path}"), [(1, generate_text(1))]
    )
    deduplicated_df = run(f"cut-passages --input {docs_path}").select("doc_id", "text")
    assert_same_rows(
        deduplicated_df, [(1, generate_text(1)), (2, ""), (3, generate_text(1).upper())]
    )


def test_cut_boilerplate_keeps_first_occurrence(run, table):
    rows = [
        (doc_id, f"{generate_text(doc_id)}\nFollow us for more") for doc_id in range(3)
    ]
    cleaned_df = run(
        f"cut-boilerplate --input {table(rows)} --min-documents 3 --keep-first"
    )
    assert_same_rows(
        cleaned_df, [rows[0], (1, generate_text(1)), (2, generate_text(2))]
    )


def test_drop_contaminated_removes_documents_with_benchmark_items(run, table):
    docs_path = table(
        [(1, generate_text(1)), (2, f"{generate_text(2)} {generate_text(9, 30)}")]
    )
    benchmark_path = table([(1, generate_text(9, 30))], "item_id long, text string")
    assert_same_rows(
        run(f"drop-contaminated --input {docs_path} --benchmark {benchmark_path}"),
        [(1, generate_text(1))],
    )


def test_saved_toxicity_model_filters_new_batch(run, table, tmp_path):
    docs_path = table(
        [
            (
                doc_id,
                generate_text(doc_id) if doc_id % 8 else generate_toxic_text(doc_id),
            )
            for doc_id in range(400)
        ]
    )
    labels_path = table(
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)],
        "doc_id long, toxic int",
    )
    train_args = f"train-toxicity --input {docs_path} --labels {labels_path} --output {tmp_path}/model".split()
    cli.main(train_args)
    with pytest.raises(SystemExit):
        cli.main(train_args)
    new_batch_path = table([(1, generate_text(1_001)), (2, generate_toxic_text(1_002))])
    assert_same_rows(
        run(f"drop-toxic --input {new_batch_path} --model {tmp_path}/model"),
        [(1, generate_text(1_001))],
    )


def test_redact_secrets_masks_password(run, table):
    docs_path = table([(1, generate_text(1)), (2, "password = made-up-42 here")])
    assert_same_rows(
        run(f"redact-secrets --input {docs_path} --mask ***"),
        [(1, generate_text(1)), (2, "password = *** here")],
    )


def test_judge_urls_applies_block_rule(run, table):
    pages_path = table(
        [(1, "https://www.junk.test"), (2, "https://fine.test/")],
        "page_id long, url string",
    )
    outcomes_path = table([("https://fine.test/a", 0)], "url string, bad int")
    rules_path = table(
        [("block", "junk.test", None)], "verdict string, host string, path string"
    )
    verdicts_df = run(
        f"judge-urls --input {pages_path} --outcomes {outcomes_path} --rules {rules_path}"
    )
    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict"),
        [(1, "junk.test", "block"), (2, None, "allow")],
    )


def test_tokens_are_counted_and_packed(run, table, tmp_path):
    options = f"--input {table([(1, generate_text(1, 5))])} --tokenizer {os.environ[TOKENIZER_DIR_ENV_VAR]}/{VOCABULARY_FILE}"
    ids = token_ids(generate_text(1, 5))
    assert_same_rows(
        run(f"count-tokens {options} --cache {tmp_path}/cache"),
        [(1, len(generate_text(1, 5)), len(ids))],
    )
    [sequence] = run(
        f"pack {options} --word-by-word --end-id 7 --capacity {len(ids) + 1}"
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*ids, 7]
