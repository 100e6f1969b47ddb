"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, raise_error

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.brute_force import token_ids
from tests.llm.invented import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import get_validated_sequence_lengths
from tests.llm.test_toxicity import generate_toxic_text
from wardcast.runtime import materialise, create_small_df

FOOTER = "Subscribe to our made-up newsletter today"
CLEAN_DOCS = [
    (doc_id, f"{generate_text(doc_id)}\n{FOOTER}") for doc_id in range(100, 260)
]
TOXIC_DOCS = [(doc_id, generate_toxic_text(doc_id)) for doc_id in range(300, 330)]
BOILERPLATE_ONLY_DOC = (400, FOOTER)
ORIGINAL = (401, generate_text(401, 3_000))
NEAR_COPY = (402, f"{generate_text(401, 3_000).upper()}\n{FOOTER}")
CONTAMINATED_DOC = (403, f"{generate_text(403)} {generate_text(999, 30)}")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            BOILERPLATE_ONLY_DOC,
            ORIGINAL,
            NEAR_COPY,
            CONTAMINATED_DOC,
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    tables = {
        "documents": with_conflicting_columns(
            docs.withColumn("n_chars", length("text").cast("long"))
        ),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, generate_text(999, 30))], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dropped_ids = {
        "toxicity": [doc_id for doc_id, _ in TOXIC_DOCS],
        "line_dedup": [400],
        "simhash_near_dedup": [402, 2, 3, 4, 6, None, None],
        "benchmark_decontamination": [403],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *expected_dropped_ids,
        "packing",
    ]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialise(stage(spark, docs, data_dir))
        assert (
            output_df.dtypes == docs.dtypes
            and output_df.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        assert output_df.count() == docs.count() - len(expected_dropped_ids[name])
        assert_same_rows(
            docs.select("doc_id").exceptAll(output_df.select("doc_id")),
            zip(expected_dropped_ids[name]),
        )
        docs = output_df


def test_run_packs_documents_that_pass_all_stages(spark, data_dir):
    retained_docs = [
        CLEAN_DOCS[0],
        *((doc_id, generate_text(doc_id)) for doc_id, _ in CLEAN_DOCS[1:]),
        ORIGINAL,
    ]
    retained_docs += [EDGE_CASE_ROWS[index] for index in (0, 3, 5, 6, 8, 11, 12, 13)]
    tokenized_docs = [
        (doc_id, np.array([*token_ids(text), 2], "<u4"))
        for doc_id, text in retained_docs
    ]
    expected = [
        (doc_id, start, ids[start : start + 4096].tobytes())
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 4096)
    ]
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert_same_rows(
        [(chunk.doc_id, chunk.start, chunk.ids) for chunk in chunks], expected
    )
    assert np.mean(get_validated_sequence_lengths(chunks, 4096)) > 0.98 * 4096


def test_resume_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def append_documents(table: str, *doc_ids: int) -> None:
        df = documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in doc_ids])
        df.write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    def make_drop_stage(doc_id: int):
        return lambda spark, docs, sf_dir: stage_calls.append(doc_id) or docs.filter(
            col("doc_id") != doc_id
        )

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error("lost on purpose").cast("string"))

    def resume_with(second_stage) -> list[int]:
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", make_drop_stage(1)), ("second", second_stage)],
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.resume(
                spark, str(tmp_path), f"{tmp_path}/work"
            ).collect()
        )

    stage_calls = []
    for table in corpus_pipeline.INPUT_TABLES:
        append_documents(table, 1, 2, 3)
    with pytest.raises(Exception, match="lost on purpose"):
        resume_with(failing_stage)
    assert resume_with(make_drop_stage(2)) == resume_with(make_drop_stage(2)) == [
        3
    ] and stage_calls == [1, 2]
    append_documents("documents", 4)
    assert resume_with(make_drop_stage(2)) == [3, 4] and stage_calls == [1, 2, 1, 2]


def test_cli_writes_training_ready_sequences(spark, small_dir, tmp_path):
    args = [
        "--data-dir",
        small_dir,
        "--output",
        str(tmp_path / "sequences"),
        "--pad-id",
        "70000",
    ]
    corpus_pipeline.main(args)
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert sequences
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        unpadded_length = sum(row.piece_lengths)
        assert (
            len(ids) in (4096, unpadded_length)
            and ((ids == 70_000) == (np.arange(len(ids)) >= unpadded_length)).all()
        )
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, no_docs, data_dir, stage):
    assert materialise(stage(spark, materialise(no_docs), data_dir)).collect() == []
