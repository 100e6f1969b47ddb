"""End-to-end tests for the CLI commands and the reports they write. All case records are synthetic."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests import invented
from tests.brute_force import auroc
from tests.comparing import assert_matches_sql, assert_same_rows
from wardcast import cli
from wardcast.jobs.history import open_current_cases
from wardcast.models.store import ModelStore
from wardcast.plans import cohort_sql, history_sql, ingest_sql, profile_sql, streams_sql
from wardcast.schema import SchemaMismatch
from wardcast.sources.tables import read_table

BAD_LINES = ["cut,off", invented.csv_line(invented.make_case(edad="N/D"))]


@pytest.fixture(scope="module")
def case_csv(tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("csv") / "cases.csv"
    lines = map(invented.csv_line, invented.make_edge_case_tables()["case_records"])
    path.write_text(
        "\n".join([invented.CSV_HEADER, *lines, *BAD_LINES]), encoding="utf-8"
    )
    return path


@pytest.fixture
def run(spark, awkward_dir, case_csv, tmp_path) -> Callable[[str], None]:
    """Return a CLI runner that replaces the {csv}, {data} and {tmp} placeholders with the test's paths."""
    return lambda command: cli.main(
        [
            arg.format(csv=case_csv, data=awkward_dir, tmp=tmp_path)
            for arg in command.split()
        ]
    )


@pytest.fixture
def written(spark, tmp_path) -> Callable:
    return lambda table: spark.read.parquet(str(tmp_path / table))


def test_ingest_csv(run, written):
    run("ingest-csv --input {csv} --output {tmp}")
    expected = [
        ("accepted", len(invented.make_edge_case_tables()["case_records"])),
        ("rejected", len(BAD_LINES)),
    ]
    assert_same_rows(written("lines").groupBy("status").count(), expected)


def test_api_commands(spark, run, written, awkward_dir):
    run(
        "api-cohort --input {data}/api_pages.parquet --fields sexo otra_com --output {tmp}/out"
    )
    assert written("out/cohort").columns == ["page_id", "record_no", "sexo", "otra_com"]

    load_command = (
        "api-load --input {data}/api_pages.parquet --warehouse {tmp} --table fetched"
    )
    for day, mode in [
        ("03", "overwrite"),
        ("04", "append"),
        ("04", "append"),
        ("06", "append"),
    ]:
        run(f"{load_command} --run-date 2020-11-{day} --mode {mode}")
    stored_df = spark.table("fetched").drop("fetched_at", "loaded_on", "particion")
    assert_matches_sql(stored_df, ingest_sql.API_RECORDS_FLATTEN_SQL, awkward_dir)


def test_history_commands(spark, run, written, awkward_dir):
    table_args = "--warehouse {tmp} --table feed.history"
    feed_args = table_args + " --updates {data}/case_updates.parquet"
    run(f"daily-load {feed_args} --run-date 2020-11-15 --mode overwrite")
    run(f"backfill {feed_args} --run-date 2020-11-30")
    run(f"reload-day {feed_args} --run-date 2020-11-30 --day 2020-11-16")
    run("history-window --end 2020-11-16 --days 8 --output {tmp}/out " + table_args)

    distinct_ids_sql = "SELECT DISTINCT update_id FROM case_updates"
    assert_matches_sql(
        spark.table("feed.history").select("update_id").distinct(),
        distinct_ids_sql,
        awkward_dir,
    )
    ids_with_duplicates_sql = "SELECT update_id FROM case_updates WHERE fecha_actualizacion BETWEEN '2020-11-09' AND '2020-11-16'"
    assert_matches_sql(
        written("out/window").select("update_id"), ids_with_duplicates_sql, awkward_dir
    )


def test_profile_writes_all_tables_and_registers_cohort(
    spark, run, written, awkward_dir
):
    run("profile --input {data}/case_records.parquet --format parquet --output {tmp}")
    expected = {
        "age_histograms": profile_sql.AGE_HISTOGRAMS_SQL,
        "age_box_plots": profile_sql.AGE_BOX_STATS_SQL,
        "class_balance": profile_sql.CLASS_BALANCE_SQL,
        "cross_tables": f"SELECT * FROM ({profile_sql.COVARIATE_CLASS_TABLES_SQL}) WHERE feature != 'neumonia'",
        "condition_rates": profile_sql.CONDITION_RATES_RANKED_SQL,
        "null_removal": f"SELECT n_removed, n_cohort, removed_share FROM ({cohort_sql.COHORT_ATTRITION_SQL})",
    }
    for table, sql in expected.items():
        assert_matches_sql(written(table), sql, awkward_dir)
    assert_matches_sql(
        spark.table("cohort"), cohort_sql.POSITIVE_COHORT_SQL, awkward_dir
    )


def test_state_series_uses_state_and_date_column_options(run, written):
    run(
        "state-series --input {csv} --output {tmp} --top 1 --states norte SUR --date-columns fecha_ingreso"
    )
    assert_same_rows(
        written("series").select("series", "entidad", "place"),
        [("fecha_ingreso", "norte", 1)],
    )


def test_train_report_tables_are_consistent(run, written, capsys):
    run(
        "train-report --input {csv} --output {tmp} --formula tipo_paciente~edad+diabetes+epoc"
    )
    assert "auroc_test" in capsys.readouterr().out
    terms = {row.term for row in written("coefficients").collect()}
    assert terms == {"intercept", "diabetes=NO", "diabetes=SI", "edad"}

    cases = invented.make_edge_case_tables()["case_records"]
    n_complete = sum(
        None not in (row["tipo_paciente"], row["edad"], row["diabetes"], row["epoc"])
        for row in cases
    )
    assert_same_rows(
        written("input"),
        [
            (
                len(cases) + len(BAD_LINES),
                len(BAD_LINES),
                len(cases) - n_complete,
                n_complete,
            )
        ],
    )

    summary_df = written("summary")
    confusion_df = (
        written("confusion").where("side = 'test'").select("label", "pred_0", "pred_1")
    )
    assert_same_rows(
        confusion_df, summary_df.select("label", "test_pred_0", "test_pred_1").collect()
    )
    metric_columns = ["label", "precision", "recall", "f1", "fpr"]
    label_metrics_df = (
        written("metrics_by_label")
        .where("side = 'train' AND NOT weighted")
        .select(metric_columns)
    )
    assert_same_rows(label_metrics_df, summary_df.select(metric_columns).collect())
    points = written("roc").orderBy("point_no").collect()
    roc_area = sum(
        (right.fpr - left.fpr) * (left.tpr + right.tpr) / 2
        for left, right in zip(points, points[1:])
    )
    assert roc_area == pytest.approx(summary_df.first().auroc_train)


def test_written_predictions_reproduce_reported_metrics(run, written):
    run("compare-selection --input {csv} --output {tmp}")
    predictions = written("predictions").toArrow().to_pandas()
    for row in written("models").collect():
        model_rows = predictions[predictions["model"] == row.model]
        assert len(model_rows) == row.n_test
        assert auroc(
            model_rows["label"].to_numpy(), model_rows["p1"].to_numpy()
        ) == pytest.approx(row.auroc_test)
        assert (
            model_rows["label"] == model_rows["prediction"]
        ).mean() == pytest.approx(row.accuracy_test)


def test_trials_use_covariates_from_options(run, written):
    trial_args = "--trial sugar tipo_paciente~diabetes --trial flat tipo_paciente~epoc --trial lungs tipo_paciente~neumonia"
    run("trials --input {csv} --output {tmp} " + trial_args)
    expected = [
        ("sugar", [], True),
        ("flat", [], False),
        ("lungs", ["neumonia"], False),
    ]
    assert_same_rows(
        written("trials").select("trial", "barred_for", "winner"), expected
    )


def test_validate(run, written):
    run(
        "validate --input {csv} --output {tmp} --formula tipo_paciente~edad+diabetes --folds 2"
    )
    ablation_aurocs = {row.dropped: row.auroc for row in written("ablation").collect()}
    assert ablation_aurocs["none"] > max(
        ablation_aurocs["edad"], ablation_aurocs["diabetes"]
    )
    assert written("folds").count() == written("weighting_effect").count() == 2
    assert written("calibration").select("model").distinct().count() == 2


def test_inference_supports_custom_outcome(run, written):
    run(
        "inference --input {csv} --output {tmp} --formula diabetes~sexo+edad --event SI"
    )
    assert {row.term for row in written("terms").collect()} == {
        "intercept",
        "sexo=MUJER",
        "edad",
    }
    fit = written("fit").first()
    assert (
        fit.n_dropped > 0
        and fit.iterations > 0
        and fit.residual_deviance <= fit.null_deviance
    )


def test_merge_publish_and_score_end_to_end(spark, run, written, awkward_dir, tmp_path):
    input_args = (
        "--cases {data}/case_records.parquet --updates {data}/case_updates.parquet"
    )
    run("merge-updates --warehouse {tmp} --table now " + input_args)
    current_df = (
        open_current_cases(spark, str(tmp_path / "now"))
        .read()
        .drop("fecha_actualizacion")
    )
    assert_matches_sql(current_df, history_sql.CURRENT_CASES_UPSERT_SQL, awkward_dir)

    run(
        "publish-model --input {tmp}/now --format current --store {tmp}/models --alpha 0.05 --calibrated"
    )
    run(
        "score --subjects {data}/test_subjects.parquet --store {tmp}/models --output {tmp}/batch"
    )
    run("export-model --store {tmp}/models --output {tmp}/exported")
    run(
        "stream-scores --landing {data}/test_subjects.* --store {tmp}/models --location {tmp}/stream"
    )

    columns = ["subject_id", "status", "p1", "prediction"]
    subjects_df = read_table(spark, awkward_dir, "test_subjects")
    expected = (
        ModelStore(spark, str(tmp_path / "models"))
        .load()
        .score(subjects_df)
        .select(columns)
        .collect()
    )
    exported_scores_df = PipelineModel.load(str(tmp_path / "exported")).transform(
        subjects_df
    )
    exported_scores_df = exported_scores_df.withColumn(
        "prediction", exported_scores_df.prediction.cast("int")
    )
    for scores_df in (
        written("batch/scores"),
        written("stream/scores"),
        exported_scores_df,
    ):
        assert_same_rows(scores_df.select(columns), expected)


def test_monitoring_commands(run, written):
    model_args = " --input {csv} --multiline --formula tipo_paciente~edad+diabetes"
    run("backtest --output {tmp}/months" + model_args)
    run("compare-admissions --output {tmp}/places" + model_args)
    assert written("months/months").isEmpty()
    for _, observed, expected in (
        written("places/admissions")
        .groupBy("level")
        .sum("observed", "expected")
        .collect()
    ):
        assert observed == pytest.approx(expected)


def test_train_classifier(run, written):
    run(
        "train-classifier --input {csv} --output {tmp} --formula tipo_paciente~edad+diabetes"
    )
    assert dict(written("lines").collect())["rejected"] == len(BAD_LINES)
    assert set(dict(written("coefficients").collect())) == {
        "intercept",
        "diabetes=NO",
        "diabetes=SI",
        "edad",
    }
    test_rows = written("scores").where("status = 'test'").collect()
    expected_auroc = auroc(
        *np.array([(row.label, row.probability[1]) for row in test_rows]).T
    )
    assert written("evaluation").first().auroc_test == pytest.approx(expected_auroc)


def test_stream(run, written, awkward_dir):
    run("stream --job history --landing {data}/case_updates.* --location {tmp}")
    assert_matches_sql(
        written("history").drop("particion"), "SELECT * FROM case_updates", awkward_dir
    )


def test_stream_exports_result_to_output_dir(run, written, awkward_dir):
    run(
        "stream --job state-series --landing {data}/case_records.* --location {tmp}/stream --output {tmp}/out"
    )
    assert_matches_sql(
        written("out/state-series"), streams_sql.STREAM_STATE_SERIES_SQL, awkward_dir
    )


def test_named_query_writes_full_result(run, written, awkward_dir):
    run("query --name distinct_values --data-dir {data} --output {tmp}")
    assert_matches_sql(
        written("distinct_values"), cohort_sql.DISTINCT_VALUES_SQL, awkward_dir
    )


def test_rejects_non_empty_output_dir(run, tmp_path, capsys):
    (tmp_path / "summary").mkdir()
    with pytest.raises(SystemExit):
        run("baseline-trial --input {csv} --output {tmp}")
    assert "not empty" in capsys.readouterr().err


def test_full_study_rejects_csv_without_result_column(run, tmp_path):
    (tmp_path / "cases.csv").write_text(invented.CSV_HEADER.replace("RESULTADO,", ""))
    with pytest.raises(SchemaMismatch, match="resultado"):
        run("full-study --input {tmp}/cases.csv --output {tmp}/out")
