"""Tests for the date-partitioned history table: files modified by each load and state after a failed load."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, nullifzero, spark_partition_id

from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    get_file_mtimes,
)
from tests.invented import (
    inject_task_failure,
    make_dataframe,
    write_landing_file,
    november_date,
    update,
)
from wardcast.jobs import history
from wardcast.jobs.history import APPEND, OVERWRITE, backfill, daily_load
from wardcast.operators.joins import HOT_KEY_ROWS
from wardcast.sources.tables import stream_landing_files
from wardcast.streaming.ingest import ingest_history

UPDATE_FEED = [
    update(1, 10, day=1),
    update(2, 11, day=2),
    update(2, 11, day=2),
    update(3, 10, day=4),
    update(4, 12, day=4),
]


@pytest.fixture
def table(spark, tmp_path):
    return history.open_history(spark, str(tmp_path))


@pytest.fixture
def feed(spark):
    return history.with_publication_partition(
        make_dataframe(spark, "case_updates", UPDATE_FEED)
    )


def read_update_ids(table) -> list[int]:
    return sorted(row.update_id for row in table.read().collect())


def get_backfill_rows(updates_df: DataFrame, table) -> DataFrame:
    """Return the DataFrame a backfill would write, preserving its partitioning."""
    captured_dfs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, location: captured_dfs.append(writer._df),
        )
        backfill(updates_df, table, november_date(9))
    [backfill_df] = captured_dfs
    return backfill_df


def test_daily_append_is_idempotent_and_preserves_existing_files(feed, table, tmp_path):
    daily_load(feed, table, november_date(2), OVERWRITE)
    mtimes_before = get_file_mtimes(tmp_path)
    assert read_update_ids(table) == [1, 2, 2]

    for day in (3, 4, 4):
        daily_load(feed, table, november_date(day), APPEND)
    assert_same_rows(table.read().select(*feed.columns), feed.collect())
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_second_batch_for_same_day_appends_multiset_difference(
    spark, feed, table, tmp_path
):
    daily_load(feed, table, november_date(4), OVERWRITE)
    mtimes_before = get_file_mtimes(tmp_path)
    second_batch_df = history.with_publication_partition(
        make_dataframe(
            spark,
            "case_updates",
            [UPDATE_FEED[3]] * 3 + [update(5, 13, day=4, edad=None)],
        )
    )
    for _ in range(2):
        daily_load(second_batch_df, table, november_date(4), APPEND)
        assert read_update_ids(table) == [1, 2, 2, 3, 3, 3, 4, 5]
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_rejects_mixing_streaming_and_batch_writes(spark, feed, tmp_path):
    write_landing_file(tmp_path / "landing", "case_updates", UPDATE_FEED)
    landing_stream = stream_landing_files(
        spark, str(tmp_path / "landing"), "case_updates"
    )
    stream_table, batch_table = (
        history.open_history(spark, str(tmp_path / name / "history"))
        for name in ("stream", "batch")
    )
    ingest_history(landing_stream, str(tmp_path / "stream"))
    with pytest.raises(ValueError, match="written by a stream"):
        daily_load(feed, stream_table, november_date(4), APPEND)
    with pytest.raises(ValueError, match="written by a stream"):
        history.reload_day(feed, stream_table, november_date(4), november_date(4))
    with pytest.raises(ValueError, match="written by a stream"):
        backfill(feed, stream_table, november_date(4))

    daily_load(feed, batch_table, november_date(4), OVERWRITE)
    with pytest.raises(ValueError, match="not written by a stream"):
        ingest_history(landing_stream, str(tmp_path / "batch"))


def test_overwrite_replaces_entire_table(feed, table):
    daily_load(feed, table, november_date(4), OVERWRITE)
    daily_load(feed, table, november_date(1), OVERWRITE)
    assert read_update_ids(table) == [1]


def test_rejects_unsupported_write_mode(feed, table):
    with pytest.raises(ValueError, match="ignore"):
        daily_load(feed, table, november_date(1), "ignore")


def test_overwrite_rejects_directory_with_unrelated_files(feed, table, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(ValueError, match="thesis.txt"):
        daily_load(feed, table, november_date(4), OVERWRITE)
    assert (tmp_path / "thesis.txt").exists()


def test_failed_reload_leaves_partition_unchanged(feed, table, tmp_path):
    daily_load(feed.filter("update_id != 4"), table, november_date(4), OVERWRITE)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="lost on purpose"):
        history.reload_day(
            inject_task_failure(feed, "update_id = 4"),
            table,
            november_date(4),
            november_date(5),
        )
    assert get_file_mtimes(tmp_path) == mtimes_before

    history.reload_day(feed, table, november_date(4), november_date(5))
    assert read_update_ids(table) == [1, 2, 2, 3, 4]
    assert {
        name.partition("/")[0]
        for name in mtimes_before.keys() - get_file_mtimes(tmp_path)
    } == {"particion=2020-11-04"}


def test_backfill_adds_only_missing_rows_and_is_idempotent(feed, table, tmp_path):
    backfill(feed.filter("update_id IN (1, 3)"), table, november_date(4))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="lost on purpose"):
        backfill(inject_task_failure(feed, "update_id = 4"), table, november_date(9))

    backfill(feed, table, november_date(9))
    mtimes_after = get_file_mtimes(tmp_path)
    assert read_update_ids(table) == [1, 2, 3, 4]
    assert mtimes_before.items() < mtimes_after.items()
    assert not any("2020-11-01" in name for name in mtimes_after.keys() - mtimes_before)

    backfill(feed, table, november_date(10))
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_backfill_prunes_partitions_and_shuffles_each_row_once(feed, table):
    backfill(feed.filter("update_id IN (1, 3)"), table, november_date(4))
    backfill_df = get_backfill_rows(feed.filter("update_id > 1"), table)
    assert re.search(
        r"PartitionFilters: \[.*particion.* IN ", get_physical_plan(backfill_df)
    )
    assert count_shuffled_rows(backfill_df) == 4 + 1
    assert_same_rows(backfill_df.select("update_id"), [(2,), (4,)])


def test_backfill_splits_large_date_partition_across_tasks(feed, table, monkeypatch):
    monkeypatch.setattr(
        "wardcast.sinks.history.SORTED_VALUES_PER_TASK",
        200 * len(feed.columns),
        raising=False,
    )
    ids = expr(
        "explode(sequence(10000 * update_id, 10000 * update_id + if(update_id = 3, 3999, 0)))"
    )
    updates_df = feed.withColumn("update_id", ids)
    backfill(updates_df.filter("update_id % 2 = 1"), table, november_date(4))

    backfill_df = get_backfill_rows(updates_df, table)
    assert (
        backfill_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 200
    )
    assert_same_rows(
        backfill_df.select(feed.columns),
        updates_df.filter("update_id % 2 = 0").distinct().collect(),
    )


def test_backfill_deduplicates_hot_keys_before_shuffle(feed, table):
    copy_index = expr(
        f"explode(sequence(1, if(update_id IN (1, 3), {2 * HOT_KEY_ROWS}, 1)))"
    )
    skewed_df = feed.withColumn("copy", copy_index).drop("copy")
    daily_load(skewed_df, table, november_date(1), OVERWRITE)
    backfill_df = get_backfill_rows(skewed_df, table)
    assert count_shuffled_rows(backfill_df) < 20
    assert_same_rows(backfill_df.select("update_id"), [(2,), (3,), (4,)])


def test_backfill_accepts_empty_input_and_never_matches_null_keys(spark, feed, table):
    backfill(feed.limit(0), table, november_date(4))
    assert table.read().isEmpty()

    rows = [
        update(1, 10, day=1),
        update(1, 10, day=2),
        update(0, 11, day=2),
        update(2, 12, day=3),
    ]
    null_overrides = {
        "update_id": nullifzero("update_id"),
        "fecha_actualizacion": nullif("particion", lit(november_date(3))),
    }
    updates_df = history.with_publication_partition(
        make_dataframe(spark, "case_updates", rows * 2)
    ).withColumns(null_overrides)
    for day in (5, 6):
        backfill(updates_df, table, november_date(day))
    expected = [
        (1, november_date(1)),
        (1, november_date(2)),
        *[(None, november_date(2)), (2, None)] * 2,
    ]
    assert_same_rows(table.read().select("update_id", "particion"), expected)


def test_backfill_ignores_temporary_files_from_killed_job(feed, table, tmp_path):
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_202011040000_0001_m_000000"
    feed.filter("update_id = 1").write.partitionBy("particion").parquet(
        str(stale_task_dir)
    )
    backfill(feed, table, november_date(4))
    assert read_update_ids(table) == [1, 2, 3, 4]


def test_window_uses_calendar_days_and_prunes_partitions(feed, table):
    daily_load(feed, table, november_date(4), OVERWRITE)
    assert_same_rows(
        table.window(november_date(4), days=3).select("update_id"),
        [(2,), (2,), (3,), (4,)],
    )
    assert table.window(november_date(3)).isEmpty()
    assert "PartitionFilters: [isnotnull(particion" in get_physical_plan(
        table.window(november_date(4))
    )
    with pytest.raises(ValueError, match="at least one day"):
        table.window(november_date(4), days=0)


def test_register_syncs_catalog_with_stored_partitions(spark, feed, table):
    for day, mode, expected_count in [
        (2, OVERWRITE, 3),
        (4, APPEND, 5),
        (1, OVERWRITE, 1),
    ]:
        daily_load(feed, table, november_date(day), mode)
        table.register("epidemic.updates")
        assert spark.table("epidemic.updates").count() == expected_count


def test_register_rejects_table_name_conflict(spark, feed, table):
    spark.range(3).write.saveAsTable("taken")
    daily_load(feed, table, november_date(4), OVERWRITE)
    with pytest.raises(ValueError, match="another table"):
        table.register("taken")
    assert spark.table("taken").count() == 3
