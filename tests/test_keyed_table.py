"""Tests for keyed table upserts and for merging the daily feed into the current cases table."""

from __future__ import annotations

import random
import shutil
from functools import partial

import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    get_file_mtimes,
)
from tests.invented import make_case, inject_task_failure, make_dataframe, update
from wardcast import runtime
from wardcast.jobs import history
from wardcast.operators.joins import HOT_KEY_ROWS
from wardcast.runtime import create_small_df
from wardcast.sinks import keyed
from wardcast.sinks.keyed import KeyedTable
from wardcast.sinks.versioned import VersionedTable

SCHEMA = StructType([StructField("id", LongType()), StructField("value", StringType())])

CASE_FILE = [
    make_case(1, edad=10),
    make_case(1, edad=10),
    make_case(2, edad=20),
    make_case(3, edad=30),
]
UPDATE_FEED = [
    update(90, 1, day=1, days_late=9, edad=11),
    update(5, 1, day=2, edad=12),
    update(6, 1, day=2, edad=13),
    update(7, 2, day=1, edad=21),
    update(8, 2, day=3, edad=None),
    update(9, 4, day=3, edad=41),
]
EXPECTED_CURRENT_ROWS = [(1, 6, 13), (2, 8, None), (3, None, 30), (4, 9, 41)]


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_every=2)
    rng, states = random.Random(1), [{}]
    for batch_id in range(6):
        changes = {
            key: rng.choice([f"batch {batch_id}", None])
            for key in rng.sample(range(12), 5)
        }
        table.upsert(create_small_df(spark, changes.items(), SCHEMA))
        assert_same_rows(
            table.replaced_by(batch_id),
            [item for item in states[-1].items() if item[0] in changes],
        )
        states.append(states[-1] | changes)
        assert_same_rows(table.read(), states[-1].items())
    assert_same_rows(table.read(before=2), states[2].items())
    assert len(list((tmp_path / "snapshots").iterdir())) > 1

    assert (superseded := table.superseded_folders())
    for folder in superseded:
        shutil.rmtree(folder)
    assert_same_rows(table.read(), states[-1].items())
    assert_same_rows(table.read(before=5), states[5].items())


def test_small_batch_does_not_shuffle_large_table(spark, tmp_path, monkeypatch):
    table = history.open_current_cases(spark, str(tmp_path))
    upserted_dfs = []
    ids = expr("explode(sequence(1L, 5000))")
    large_batch_df = make_dataframe(
        spark, "case_updates", [update(0, 0, day=2)]
    ).withColumn("id_registro", ids)
    for version in range(3):
        history.merge_updates(
            large_batch_df.withColumn(
                "update_id", col("id_registro") + 5_000 * version
            ),
            table,
        )

    with monkeypatch.context() as patch:
        patch.setattr(table, "upsert", upserted_dfs.append)
        history.merge_updates(
            make_dataframe(
                spark, "case_updates", [update(1, 7, day=3), update(2, 8, day=1)]
            ),
            table,
        )
    assert 0 < count_shuffled_rows(upserted_dfs[0]) < 20

    table.upsert(upserted_dfs[0])
    replaced_df = table.replaced_by(table.last_batch()).select(
        "id_registro", "update_id"
    )
    assert count_shuffled_rows(replaced_df) < 20
    assert_same_rows(replaced_df, [(7, 10_007)])


def test_bucketed_snapshot_is_not_shuffled_when_changes_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        keyed, "measured_keys", partial(keyed.measured_keys, max_broadcast_keys=0)
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], bucketed=True)
    for n_rows in (5_000, 10):
        table.upsert(spark.range(n_rows).withColumn("value", lit(str(n_rows))))
    assert count_shuffled_rows(table.read()) == 20
    assert_same_rows(
        table.read().groupBy("value").count(), [("5000", 4_990), ("10", 10)]
    )


def test_bucket_count_scales_with_seed_data_size(spark, tmp_path, monkeypatch):
    cases_df = make_dataframe(spark, "case_records", [make_case()]).withColumn(
        "id_registro", expr("explode(sequence(1L, 1000))")
    )
    n_buckets = runtime.get_shuffle_parallelism(spark) + 1
    monkeypatch.setattr(
        runtime, "SORTED_VALUES_PER_TASK", 1_000 * len(cases_df.columns) // n_buckets
    )
    table = history.open_current_cases(spark, str(tmp_path))
    history.seed_current_cases(cases_df, table)
    assert len(get_file_mtimes(tmp_path)) >= n_buckets
    assert_same_rows(table.read().select(cases_df.columns), cases_df.collect())


def test_compaction_increases_bucket_count_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "SORTED_VALUES_PER_TASK", 100 * len(SCHEMA))
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], compact_every=1, bucketed=True
    )
    n_buckets = 2 * runtime.get_shuffle_parallelism(spark)
    for n_rows in (1, 100 * n_buckets - 1):
        table.upsert(spark.range(n_rows).withColumn("value", lit("any")))
    [snapshot] = (tmp_path / "snapshots").glob("000001-*")
    assert len(get_file_mtimes(snapshot)) == n_buckets
    assert table.read().count() == 100 * n_buckets - 1


def test_cases_are_shuffled_once_without_map_side_sort(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "SORTED_VALUES_PER_TASK", 1, raising=False)
    table = history.open_current_cases(spark, str(tmp_path))
    plans = []
    shuffled_row_counts = []

    def record_and_upsert(rows, **options):
        plans.append(get_physical_plan(rows))
        shuffled_row_counts.append(count_shuffled_rows(rows))
        KeyedTable.upsert(table, rows, **options)

    monkeypatch.setattr(table, "upsert", record_and_upsert)
    history.seed_current_cases(make_dataframe(spark, "case_records", CASE_FILE), table)
    history.merge_updates(make_dataframe(spark, "case_updates", UPDATE_FEED), table)
    assert not any(
        "row_number(), 1, Partial" in plan
        for plan in [*plans, get_physical_plan(table.read())]
    )
    assert shuffled_row_counts == [len(CASE_FILE), len(UPDATE_FEED)]


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path, monkeypatch):
    table = history.open_current_cases(spark, str(tmp_path))
    upserted_dfs = []
    monkeypatch.setattr(
        table, "upsert", lambda rows, **options: upserted_dfs.append(rows)
    )
    copy_index = expr(
        f"explode(sequence(1L, if(id_registro = 1, {2 * HOT_KEY_ROWS}, 1)))"
    )
    cases_df = make_dataframe(spark, "case_records", CASE_FILE[1:])
    updates_df = make_dataframe(
        spark, "case_updates", [update(0, 1, day=1), update(0, 2, day=1)]
    )
    history.seed_current_cases(
        cases_df.withColumn("copy", copy_index).drop("copy"), table
    )
    history.merge_updates(updates_df.withColumn("update_id", copy_index), table)

    seeded_df, merged_df = upserted_dfs
    assert count_shuffled_rows(seeded_df) < 10 and count_shuffled_rows(merged_df) < 10
    assert_same_rows(
        seeded_df.select("id_registro", "edad"), [(1, 10), (2, 20), (3, 30)]
    )
    assert_same_rows(
        merged_df.select("id_registro", "update_id"), [(1, 2 * HOT_KEY_ROWS), (2, 1)]
    )


@pytest.mark.parametrize(
    ("case_file", "feed", "expected"),
    [
        ([], [], []),
        ([], UPDATE_FEED, [(None, 6, 13), (2, 8, None), (4, 9, 41)]),
        (
            CASE_FILE,
            UPDATE_FEED * 2,
            [(None, None, 10), (None, 6, 13), *EXPECTED_CURRENT_ROWS[1:]],
        ),
    ],
)
def test_null_keys_are_deduplicated_but_never_match_and_inputs_may_be_empty(
    spark, tmp_path, case_file, feed, expected
):
    table = history.open_current_cases(spark, str(tmp_path))
    null_overrides = {"id_registro": expr("nullif(id_registro, 1)")}
    history.seed_current_cases(
        make_dataframe(spark, "case_records", case_file).withColumns(null_overrides),
        table,
    )
    history.merge_updates(
        make_dataframe(spark, "case_updates", feed).withColumns(null_overrides), table
    )
    assert_same_rows(table.read().select("id_registro", "update_id", "edad"), expected)


def test_upsert_ignores_replayed_batch_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for batch_id, value in [
        (0, "first"),
        (1, "second"),
        (1, "replayed"),
        (0, "replayed"),
    ]:
        table.upsert(create_small_df(spark, [(1, value)], SCHEMA), batch_id)
    assert_same_rows(table.read(), [(1, "second")])


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.write(create_small_df(spark, [(1, "whole")], SCHEMA))
    writer = create_small_df(spark, [(1, "half")], SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        str(tmp_path / "000001-a")
    )
    assert_same_rows(table.latest(), [(1, "whole")])

    assert table.write(create_small_df(spark, [(1, "again")], SCHEMA)) == 1
    assert_same_rows(table.latest(), [(1, "again")])


@pytest.mark.parametrize(
    "batches",
    [
        [UPDATE_FEED],
        [UPDATE_FEED[2:], UPDATE_FEED[:2], UPDATE_FEED],
        [UPDATE_FEED[4:], UPDATE_FEED[:2], UPDATE_FEED[2:4], UPDATE_FEED[:1]],
    ],
)
def test_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, tmp_path, batches
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        history.CURRENT_CASE_SCHEMA,
        ["id_registro"],
        compact_every=1,
    )
    for batch in batches:
        history.seed_current_cases(
            make_dataframe(spark, "case_records", CASE_FILE), table
        )
        history.merge_updates(make_dataframe(spark, "case_updates", batch), table)
    assert_same_rows(
        table.read().select("id_registro", "update_id", "edad"), EXPECTED_CURRENT_ROWS
    )


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    table = history.open_current_cases(spark, str(tmp_path))
    updates_df = make_dataframe(spark, "case_updates", UPDATE_FEED)
    history.seed_current_cases(make_dataframe(spark, "case_records", CASE_FILE), table)
    with pytest.raises(Exception, match="lost on purpose"):
        history.merge_updates(inject_task_failure(updates_df, "update_id = 9"), table)
    assert_same_rows(table.read().select("edad"), [(10,), (20,), (30,)])

    history.merge_updates(updates_df, table)
    assert_same_rows(
        table.read().select("id_registro", "update_id", "edad"), EXPECTED_CURRENT_ROWS
    )
