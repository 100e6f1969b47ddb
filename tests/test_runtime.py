"""Tests for runtime helpers, including shared scratch storage and size-limited collects."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from wardcast import files, runtime


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    first_dir, second_dir = (
        Path(runtime.create_scratch_dir(spark, "job")) for _ in range(2)
    )
    assert (
        first_dir != second_dir
        and first_dir.parent == second_dir.parent == shared_dir
        and first_dir.is_dir()
    )


def test_materialise_writes_to_shared_storage_and_avoids_recomputation(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    files_before = set(shared_dir.rglob("part-*"))
    materialised_df = runtime.materialise(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID') AS draw")
    )
    assert set(shared_dir.rglob("part-*")) > files_before
    assert sorted(materialised_df.collect()) == sorted(
        materialised_df.select("draw").collect()
    )


def test_cleanup_deletes_scratch_table_and_rejects_other_dirs(spark, tmp_path):
    with runtime.ScratchTable(spark.range(5)) as df:
        data_files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert data_files and all(path.exists() for path in data_files)
    assert not any(path.exists() for path in data_files)
    with pytest.raises(ValueError, match="no temporary folder"):
        files.remove_temp_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_materialise_step_cleans_up_intermediates_on_success_and_failure(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    upstream_df = runtime.materialise(spark.range(5))
    dirs_before = set(shared_dir.iterdir())
    with pytest.raises(AttributeError):
        runtime.materialise_step(
            lambda: runtime.materialise(upstream_df).no_such_column
        )
    assert set(shared_dir.iterdir()) == dirs_before
    result = runtime.materialise_step(
        lambda: runtime.materialise(runtime.materialise(upstream_df).filter("id > 1"))
    )
    assert len(set(shared_dir.iterdir()) - dirs_before) == 1
    assert (result.rows.count(), upstream_df.count()) == (3, 5)


def test_resumable_step_is_computed_once_for_same_inputs(spark, tmp_path):
    compute = Mock(side_effect=lambda: spark.range(3))
    first_path, rerun_path, other_path = (
        runtime.run_resumable_step(spark, compute, str(tmp_path), inputs)
        for inputs in "aab"
    )
    assert (
        first_path == rerun_path != other_path
        and compute.call_count == 2
        and spark.read.parquet(first_path).count() == 3
    )


def test_directory_version_changes_when_files_change(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "rows").write_text("one")
    initial_version = files.version(spark, str(tmp_path))
    assert files.version(spark, str(tmp_path)) == initial_version
    (tmp_path / "day=1" / "rows").write_text("one more")
    assert files.version(spark, str(tmp_path)) != initial_version


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(session)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        runtime.collect_at_most(spark.range(4), 3, "rows")


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert runtime.repartition_for_parsing(partitioned_df) is partitioned_df
    assert (
        runtime.repartition_for_parsing(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )
