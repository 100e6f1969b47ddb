"""Tests that sketch-based queries match exact results within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tests.brute_force import auroc
from tests.comparing import connect_duckdb
from wardcast.operators import curves, versions
from wardcast.plans import history, scorers
from wardcast.plans.inputs_sql import USABLE_SCORES

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "uniform_dir", "empty_dir"]


def read_usable_scores(data_dir: str):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH {USABLE_SCORES} SELECT scorer, score, label FROM usable"
        ).df()


def assert_auc_estimates_are_close(estimates: list, scores) -> None:
    assert sorted(row.scorer for row in estimates) == sorted(set(scores["scorer"]))
    for row in estimates:
        scorer_rows = scores[scores["scorer"] == row.scorer]
        label = scorer_rows["label"].to_numpy()
        assert (row.n_pos, row.n_neg) == (label.sum(), len(label) - label.sum())
        if row.n_pos and row.n_neg:
            assert row.auroc == pytest.approx(
                auroc(label, scorer_rows["score"].to_numpy()), abs=0.001
            )
        else:
            assert row.auroc is None


def assert_curves_are_close(points: list, scores) -> None:
    assert len(points) == 100 * scores["scorer"].nunique()
    for scorer, scorer_rows in scores.groupby("scorer"):
        score = scorer_rows["score"].to_numpy()
        label = scorer_rows["label"].to_numpy()
        curve = sorted(
            (row for row in points if row.scorer == scorer),
            key=lambda row: row.point_no,
        )
        thresholds = [row.threshold for row in curve]
        assert [row.point_no for row in curve] == list(range(1, 101))
        assert (
            thresholds == sorted(thresholds, reverse=True)
            and thresholds[-1] == score.min()
        )
        for row in curve:
            min_rank = (score > row.threshold).sum() + 1
            max_rank = (score >= row.threshold).sum()
            tolerance = 0.001 * len(score) + 1
            assert row.n == len(score) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= row.point_no * len(score) / 100
                <= max_rank + tolerance
            )
            for rate, target in ((row.tpr, 1), (row.fpr, 0)):
                predicted_positive = score[label == target] >= row.threshold
                assert rate == (
                    pytest.approx(predicted_positive.mean())
                    if len(predicted_positive)
                    else None
                )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_auroc_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_auc_estimates_are_close(
        scorers.approx_auroc(spark, data_dir).collect(), read_usable_scores(data_dir)
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_roc_curve_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_curves_are_close(
        scorers.approx_roc_curve(spark, data_dir).collect(),
        read_usable_scores(data_dir),
    )


def test_sketches_stay_accurate_when_compressed_and_merged(spark):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "rand(1) AS u", "int(rand(2) < u) AS label"
    )
    distributions_sql = "stack(3, 'smooth', u, 'bunched', 0.5 + u * 1e-9, 'tied', if(u < 0.6, 0.25, u)) AS (scorer, score)"
    labelled_df = df.selectExpr("label", distributions_sql)
    scores = labelled_df.toArrow().to_pandas()
    assert_auc_estimates_are_close(
        curves.estimate_auroc(labelled_df, ["scorer"]).collect(), scores
    )
    assert_curves_are_close(
        curves.downsampled_roc_curve(labelled_df, ["scorer"]).collect(), scores
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_distinct_cases_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as connection:
        updates = connection.sql(
            "SELECT fecha_actualizacion, id_registro FROM case_updates"
        ).fetchall()
    estimates = history.approx_distinct_updated_cases(spark, data_dir).collect()
    assert sorted(row.fecha for row in estimates) == sorted({day for day, _ in updates})
    for row in estimates:
        daily_ids = [case_id for day, case_id in updates if day == row.fecha]
        cumulative_ids = {case_id for day, case_id in updates if day <= row.fecha}
        assert row.n_rows == len(daily_ids)
        assert [row.cases_that_day, row.cases_to_date] == pytest.approx(
            [len(set(daily_ids)), len(cumulative_ids)], rel=0.03
        )


def test_approx_distinct_cases_at_high_cardinality(spark):
    updates_df = spark.range(900_000).select(
        expr("date_add(DATE'2020-11-01', int(id div 300000)) AS fecha_actualizacion"),
        expr("id % 500000 AS id_registro"),
    )
    estimates = versions.estimate_distinct_cases(updates_df).orderBy("fecha").collect()
    assert [row.cases_that_day for row in estimates] == pytest.approx(
        [300_000] * 3, rel=0.03
    )
    assert [row.cases_to_date for row in estimates] == pytest.approx(
        [300_000, 500_000, 500_000], rel=0.03
    )
