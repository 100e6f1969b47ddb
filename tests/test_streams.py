"""Tests that streaming results are unaffected by micro-batch boundaries, arrival order and crash recovery."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, count, to_date
from pyspark.sql.streaming import DataStreamWriter

from tests import invented
from tests.comparing import assert_matches_sql, assert_same_rows, get_file_mtimes
from tests.invented import make_dataframe, write_landing_file, update
from wardcast.models.training import train_on_rows
from wardcast.plans import ingest_sql, streams_sql
from wardcast.plans.inputs import read_cohort
from wardcast.schema import (
    DEATH_DATE,
    HOSPITALISED,
    OUTCOME,
    RESULT,
    STATE,
    UPDATE_SCHEMA,
)
from wardcast.sinks.history import SHARDS_PER_DAY
from wardcast.sinks.versioned import VersionedTable
from wardcast.sources.tables import stream_landing_files
from wardcast.streaming import ingest, tracking

TABLES = invented.make_edge_case_tables()


def delete_last_commit(stream_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after a batch write, forcing a replay."""
    for commits_dir in stream_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_crash(spark, tmp_path) -> Callable:
    """Run a job on two landing files of randomly ordered rows, simulate a crash, and restart after a third arrives."""
    landing_dir = tmp_path / "landing"
    stream_dir = tmp_path / "stream"

    def run(table: str, job: Callable):
        rows = random.Random(3).sample(TABLES[table], len(TABLES[table]))
        write_landing_file(landing_dir, table, rows[0::3])
        write_landing_file(landing_dir, table, rows[1::3])
        job(
            stream_landing_files(spark, str(landing_dir), table, files_per_batch=1),
            str(stream_dir),
        )
        delete_last_commit(stream_dir)
        write_landing_file(landing_dir, table, rows[2::3])
        return job(
            stream_landing_files(spark, str(landing_dir), table, files_per_batch=1),
            str(stream_dir),
        )

    return run


def test_history_ingest_recovers_from_crash(spark, run_with_crash):
    history_df = run_with_crash("case_updates", ingest.ingest_history)
    expected_df = make_dataframe(
        spark, "case_updates", TABLES["case_updates"]
    ).selectExpr("*", "fecha_actualizacion")
    assert_same_rows(
        history_df.select(*UPDATE_SCHEMA.names, "particion"), expected_df.collect()
    )


def test_history_ingest_limits_files_per_date_partition(spark, tmp_path):
    for i in range(8):
        write_landing_file(
            tmp_path / "landing",
            "case_updates",
            [update(i, i, day) for day in (1, 2, 3)],
        )
    history_df = ingest.ingest_history(
        stream_landing_files(spark, str(tmp_path / "landing"), "case_updates"),
        str(tmp_path),
    )
    assert (
        history_df.count() == 24 and len(history_df.inputFiles()) <= 3 * SHARDS_PER_DAY
    )


def assert_account_is_persisted(summary_df) -> None:
    assert summary_df.inputFiles() and all(
        "/account/" in path for path in summary_df.inputFiles()
    )


def test_csv_ingest_recovers_from_crash(run_with_crash, awkward_dir):
    report = run_with_crash("case_csv_lines", ingest.ingest_csv_lines)
    assert_matches_sql(
        report["account"], streams_sql.STREAM_CSV_INGEST_SQL, awkward_dir
    )
    assert_account_is_persisted(report["account"])
    assert_matches_sql(
        report["cases"].drop("file_id", "line_no"),
        ingest_sql.CSV_CASE_INGEST_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        report["quarantine"], ingest_sql.CSV_REJECTED_LINES_SQL, awkward_dir
    )


def test_api_ingest_recovers_from_crash(run_with_crash, awkward_dir):
    report = run_with_crash("api_pages", ingest.ingest_api_pages)
    assert_matches_sql(
        report["account"], streams_sql.STREAM_API_INGEST_SQL, awkward_dir
    )
    assert_account_is_persisted(report["account"])
    positives_sql = f"SELECT * FROM ({ingest_sql.API_RECORDS_FLATTEN_SQL}) WHERE resultado = 'Positivo SARS-CoV-2'"
    assert_matches_sql(
        report["positives"].drop("fetched_at", "particion"), positives_sql, awkward_dir
    )
    unusable_pages_sql = f"""
        SELECT api_pages.*, outcome FROM api_pages JOIN ({ingest_sql.API_PAGE_AUDIT_SQL}) USING (page_id)
        WHERE n_records IS NULL"""
    assert_matches_sql(report["set_aside"], unusable_pages_sql, awkward_dir)


def test_current_cases_recover_from_crash(run_with_crash, awkward_dir):
    current_df = run_with_crash("case_updates", tracking.track_current_cases)
    columns = [
        "id_registro",
        "update_id",
        "fecha_actualizacion",
        RESULT,
        OUTCOME,
        STATE,
        DEATH_DATE,
        "n_versions",
    ]
    assert_matches_sql(
        current_df.select(columns), streams_sql.STREAM_CURRENT_CASES_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    ("table", "job", "sql"),
    [
        (
            "case_records",
            tracking.track_state_series,
            streams_sql.STREAM_STATE_SERIES_SQL,
        ),
        (
            "case_updates",
            tracking.track_condition_rates,
            streams_sql.STREAM_CONDITION_RATES_SQL,
        ),
        (
            "triage_scores",
            tracking.track_daily_confusion,
            streams_sql.STREAM_DAILY_CONFUSION_SQL,
        ),
    ],
    ids=["state series", "condition rates", "daily confusion"],
)
def test_streaming_aggregations_recover_from_crash(
    run_with_crash, awkward_dir, table, job, sql
):
    assert_matches_sql(run_with_crash(table, job), sql, awkward_dir)


def test_scores_each_subject_exactly_once(spark, run_with_crash, awkward_dir):
    model = train_on_rows(read_cohort(spark, awkward_dir)).model
    report = run_with_crash(
        "test_subjects",
        lambda stream_df, stream_dir: ingest.score_requests(
            stream_df, model, stream_dir
        ),
    )
    expected_df = model.score(
        make_dataframe(spark, "test_subjects", TABLES["test_subjects"])
    )
    assert_same_rows(
        report["scores"], expected_df.select(report["scores"].columns).collect()
    )
    expected_daily_df = expected_df.groupBy(to_date("requested_at"), "status").agg(
        count("*"), avg("p1")
    )
    assert_same_rows(report["daily_risk"], expected_daily_df.collect())
    assert_account_is_persisted(report["daily_risk"])


@pytest.mark.parametrize(
    ("table", "job", "parses"),
    [
        ("case_updates", tracking.track_current_cases, 0),
        ("triage_scores", tracking.track_daily_confusion, 0),
        ("api_pages", ingest.ingest_api_pages, 1),
    ],
)
def test_plans_avoid_python_udfs_and_repeated_json_parsing(
    spark, tmp_path, monkeypatch, table, job, parses
):
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )
    write_landing_file(tmp_path / "landing", table, TABLES[table])
    job(stream_landing_files(spark, str(tmp_path / "landing"), table), str(tmp_path))
    plan_lines = [
        line
        for query in queries
        for line in query._jsq.explainInternal(False).splitlines()
    ]
    assert any("FileScan" in line for line in plan_lines)
    assert not any(
        keyword in line
        for line in plan_lines
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert (
        sum("from_json(" in query._jsq.explainInternal(False) for query in queries)
        == parses
    )


def test_rates_reflect_corrections_after_failed_write(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    original_write = VersionedTable.write

    def refresh_diabetes_rate() -> tuple:
        stream_df = stream_landing_files(spark, str(landing_dir), "case_updates")
        rates_df = tracking.track_condition_rates(stream_df, str(tmp_path / "stream"))
        return rates_df.where("flag = 'diabetes'").first()[1:]

    def fail_on_rates_write(table, rows, version):
        if table.location.endswith("rates"):
            raise OSError("lost on purpose")
        return original_write(table, rows, version)

    admitted_fields = {"diabetes": "SI", "tipo_paciente": HOSPITALISED}
    write_landing_file(
        landing_dir,
        "case_updates",
        [update(1, 1, day=2, **admitted_fields), update(2, 2, day=2, diabetes="SI")],
    )
    assert refresh_diabetes_rate() == (2, 1, 0.5)

    retraction = update(3, 1, day=3, resultado="Pendiente")
    stale_update = update(4, 2, day=1, days_late=5, **admitted_fields)
    write_landing_file(landing_dir, "case_updates", [retraction, stale_update])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost on purpose"
    ):
        patch.setattr(VersionedTable, "write", fail_on_rates_write)
        refresh_diabetes_rate()
    assert refresh_diabetes_rate() == (1, 0, 0.0)


def test_rerun_without_new_files_leaves_table_and_session_unchanged(spark, tmp_path):
    write_landing_file(tmp_path / "landing", "case_updates", [update(1, 1, day=1)])
    original_conf = spark.conf.getAll
    mtime_snapshots = []
    for _ in range(2):
        stream_df = stream_landing_files(
            spark, str(tmp_path / "landing"), "case_updates"
        )
        assert (
            tracking.track_current_cases(stream_df, str(tmp_path / "stream")).count()
            == 1
        )
        mtime_snapshots.append(get_file_mtimes(tmp_path / "stream"))
    assert mtime_snapshots[0] == mtime_snapshots[1]
    assert spark.conf.getAll == original_conf and not spark.streams.active
