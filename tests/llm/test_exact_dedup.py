"""Tests for the persistent digest index: incremental batches, idempotent replays and on-disk layout."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.invented import documents
from wardcast.llm.exact_dedup import DigestIndex

FIRST_BATCH = [(1, "a"), (2, "a"), (3, "A"), (4, "a ")]
SECOND_BATCH = [(2, "a"), (9, "a"), (7, "b"), (8, "b")]


def add(spark, index_path, rows: list[tuple], delivery: str) -> list:
    return (
        DigestIndex(spark, str(index_path))
        .add(documents(spark, rows), delivery)
        .drop("digest")
        .collect()
    )


def test_keeps_max_id_from_earliest_batch_and_replays_are_idempotent(spark, tmp_path):
    expected_first = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    expected_second = [
        (2, 2, 2, False),
        (9, 2, 2, False),
        (7, 8, 2, False),
        (8, 8, 2, True),
    ]
    for _ in range(2):
        assert_same_rows(add(spark, tmp_path, FIRST_BATCH, "monday"), expected_first)
        assert_same_rows(add(spark, tmp_path, SECOND_BATCH, "tuesday"), expected_second)
        assert DigestIndex(spark, str(tmp_path)).table.rows().count() == 4


def test_add_and_filter_returns_one_row_per_new_text(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert_same_rows(
        index.add_and_filter(documents(spark, FIRST_BATCH * 2), "monday"),
        FIRST_BATCH[1:],
    )
    assert_same_rows(
        index.add_and_filter(documents(spark, SECOND_BATCH), "tuesday"), [(8, "b")]
    )


def test_index_reopens_without_catalog_entry(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        documents(spark, FIRST_BATCH), "monday"
    )
    for table in spark.catalog.listTables(pattern="wardcast_buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(add(spark, tmp_path, [(5, "a")], "later"), [(5, 2, 1, False)])
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=4)


def test_index_is_bucketed_sorted_and_not_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(200)]), "first"
    )
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = get_physical_plan(
        index.table.missing(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_digests(
    spark, tmp_path, buckets
):
    source_dir = tmp_path / "old"
    target_dir = tmp_path / "new"
    index = DigestIndex(spark, str(source_dir), buckets=2)
    for start_id in (0, 100):
        index.add(
            documents(
                spark,
                [(doc_id, str(doc_id)) for doc_id in range(start_id, start_id + 100)],
            ),
            f"from {start_id}",
        )
    index.table.compact_into(str(target_dir), buckets)

    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in target_dir.rglob("*.parquet")
    ]
    assert len(digests_per_file) == (buckets or 2) and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert sum(map(len, digests_per_file)) == index.table.rows().count() == 200
    new_batch = [(500, "7"), (501, "107"), (502, "new")]
    assert_same_rows(
        add(spark, target_dir, new_batch, "later"),
        [(500, 7, 1, False), (501, 107, 1, False), (502, 502, 1, True)],
    )
    with pytest.raises(ValueError, match="holds digests"):
        index.table.compact_into(str(target_dir), buckets)


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    unique = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 5, None, -(2**63), 2**63 - 1, 9)
    ]
    empty = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    duplicates = [
        (4, 4, 3, True),
        (4, 4, 3, False),
        (None, 4, 3, False),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]
    assert_same_rows(
        DigestIndex(spark, str(tmp_path)).add(odd_docs, "odd").drop("digest"),
        unique + empty + duplicates,
    )


def test_handles_empty_input(spark, no_docs, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).add(no_docs, "nothing").collect() == []


def test_empty_index_can_be_compacted(spark, tmp_path):
    DigestIndex(spark, str(tmp_path / "old")).table.compact_into(str(tmp_path / "new"))
    assert DigestIndex(spark, str(tmp_path / "new")).table.rows().isEmpty()
