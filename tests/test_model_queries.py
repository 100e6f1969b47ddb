"""Test the modelling queries against NumPy reference models fitted on row-level data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import invented
from tests.brute_force import Logit, auroc, is_training, key_buckets, labels, log_loss
from tests.comparing import assert_same_rows, connect_duckdb
from wardcast.jobs.modelling import TRIALS
from wardcast.plans import features, modelling, monitoring, streams
from wardcast.plans.catalogue import discover_queries
from wardcast.plans.features_sql import AGE_ANOVA_TEST_SQL, CHISQ_FEATURE_SELECTION_SQL
from wardcast.plans.history_sql import CURRENT_CASES_UPSERT_SQL
from wardcast.plans.ingest_sql import CHECKED_LINES, CSV_CASE_INGEST_SQL
from wardcast.plans.inputs_sql import IS_COMPLETE, IS_POSITIVE
from wardcast.spec import HOSPITALISATION

TOLERANCE = 1e-7


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_pandas_table(
    data_dir: str,
    table: str = "case_records",
    where: str = f"{IS_POSITIVE} AND {IS_COMPLETE}",
) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"SELECT * FROM {table} WHERE {where}").df()


def nan_to_none(values: np.ndarray) -> list[float | None]:
    return [None if math.isnan(value) else value for value in values.tolist()]


def predicted(risks: list[float | None]) -> list[int | None]:
    return [None if risk is None else int(risk > 0.5) for risk in risks]


def sampling_error(label: np.ndarray) -> float:
    """How far a metric may move when a model sees a random 70% of the rows instead of all."""
    return 0.005 + 3 / math.sqrt(min(label.sum(), (1 - label).sum()))


def assert_about_seventy_percent(n_train: int, n_rows: int) -> None:
    assert abs(n_train - 0.7 * n_rows) <= 3 * math.sqrt(n_rows)


@pytest.mark.parametrize(
    ("query", "options"),
    [
        (modelling.weighted_logit_coefficients, {}),
        (modelling.unweighted_logit_coefficients, {"weighted": False, "scaled": False}),
        (modelling.chisq_logit_coefficients, {"alpha": 0.05}),
    ],
)
def test_coefficients_are_the_optimum(spark, data_dir, query, options):
    terms = Logit(read_pandas_table(data_dir), **options).terms
    assert_same_rows(
        query(spark, data_dir),
        [(term, value, math.exp(value)) for term, value in terms.items()],
        TOLERANCE,
    )


def test_inference_and_goodness_of_fit(spark, data_dir):
    cohort_df = read_pandas_table(data_dir, where=IS_COMPLETE)
    indicator_names = [
        f"{column}={value}"
        for column in HOSPITALISATION.categorical
        for value in sorted(set(cohort_df[column]))[1:]
    ]
    model = Logit(
        cohort_df, weighted=False, scaled=False, names=[*indicator_names, "edad"]
    )
    expected = [
        (
            term,
            estimate,
            std_error,
            estimate / std_error,
            math.erfc(abs(estimate / std_error) / math.sqrt(2)),
        )
        for (term, estimate), std_error in zip(
            model.terms.items(), np.sqrt(np.diag(model.covariance)).tolist()
        )
    ]
    assert_same_rows(modelling.glm_inference_job(spark, data_dir), expected, 1e-6)

    n = len(cohort_df)
    n_terms = len(expected)
    label = labels(cohort_df)
    null_deviance, residual_deviance = (
        2 * n * log_loss(label, risk)
        for risk in (np.full(n, label.mean()), model.risk(cohort_df))
    )
    n_dropped = len(read_pandas_table(data_dir, where="true")) - n
    summary = (
        n,
        n_dropped,
        n_terms,
        null_deviance,
        residual_deviance,
        n - 1,
        n - n_terms,
        residual_deviance + 2 * n_terms,
    )
    assert_same_rows(modelling.glm_fit_summary(spark, data_dir), [summary])


def test_unscaled_fits_converge_with_extreme_age_outlier(spark, tmp_path):
    tables = invented.make_edge_case_tables()
    tables["case_records"].append(
        invented.make_case(8_888, edad=999_999_999, tipo_paciente="HOSPITALIZADO")
    )
    data_dir = invented.write_tables(tmp_path, tables)
    options = {"weighted": False, "scaled": False}
    test_coefficients_are_the_optimum(
        spark, data_dir, modelling.unweighted_logit_coefficients, options
    )
    test_inference_and_goodness_of_fit(spark, data_dir)
    cohort_df = read_pandas_table(data_dir)
    assert_summary_is_plausible(
        modelling.unweighted_trial_job(spark, data_dir).collect(),
        cohort_df,
        Logit(cohort_df, **options),
    )


def test_portable_classifier_reports_status_and_scores_per_line(spark, data_dir):
    lines_df = read_pandas_table(
        data_dir, f"(WITH {CHECKED_LINES} SELECT * FROM checked)", "true"
    ).set_index("line_id")
    statuses = pd.Series("incomplete", lines_df.index).mask(
        lines_df["reason"].notna(), "rejected"
    )
    statuses = statuses.mask(lines_df["skipped"], "skipped")
    cohort_df = read_pandas_table(data_dir, f"({CSV_CASE_INGEST_SQL})", IS_COMPLETE)
    expected = [
        (line_id, status, None, None, None, None)
        for line_id, status in statuses.drop(cohort_df["line_id"]).items()
    ]
    model = Logit(cohort_df[is_training(cohort_df)])
    outcomes = zip(
        is_training(cohort_df),
        labels(cohort_df).tolist(),
        nan_to_none(model.risk(cohort_df)),
        model.log_odds(cohort_df),
    )
    for line_id, (is_train, label, p1, log_odds) in zip(
        cohort_df["line_id"].tolist(), outcomes
    ):
        scores = (None,) * 3 if p1 is None else (p1, log_odds, int(p1 > 0.5))
        expected.append(
            (
                line_id,
                "train" if is_train else "unseen" if p1 is None else "test",
                label,
                *scores,
            )
        )
    assert_same_rows(
        modelling.portable_classifier_job(spark, data_dir), expected, TOLERANCE
    )


def test_monthly_backtest(spark, tmp_path):
    cases = invented.make_edge_case_tables()["case_records"]
    months = [date(2020, 3, 1)] * 3 + [date(2020, 5, 1), date(2021, 1, 1)]
    cases = [
        row | {"fecha_ingreso": months[index % 5].replace(day=1 + index % 28)}
        for index, row in enumerate(cases)
    ]
    cases += [
        invented.make_case(fecha_ingreso=day)
        for day in (None, date(2019, 1, 31), date(2019, 2, 1))
    ]
    cases += [invented.make_case(sexo="OTRO", fecha_ingreso=date(2021, 1, 9))]
    data_dir = invented.write_tables(tmp_path, {"case_records": cases})

    cohort_df = read_pandas_table(data_dir).dropna(subset="fecha_ingreso")
    admission_month = cohort_df["fecha_ingreso"].map(
        lambda day: day.date().replace(day=1)
    )
    expected = []
    for month in sorted(set(admission_month))[1:]:
        train_df, month_df = (
            cohort_df[admission_month < month],
            cohort_df[admission_month == month],
        )
        test_df = month_df[
            np.all(
                [
                    month_df[name].isin(train_df[name])
                    for name in HOSPITALISATION.categorical
                ],
                axis=0,
            )
        ]
        metrics = (None, None)
        if labels(train_df).any():
            risk = Logit(train_df).risk(test_df).round(12)
            metrics = (auroc(labels(test_df), risk), log_loss(labels(test_df), risk))
        expected.append(
            (
                month,
                len(train_df),
                len(month_df) - len(test_df),
                len(test_df),
                int(labels(test_df).sum()),
                *metrics,
            )
        )
    assert [row[-1] is None for row in expected] == [
        True,
        True,
        False,
        False,
    ] and expected[-1][2] == 1
    assert_same_rows(
        monitoring.monthly_backtest_job(spark, data_dir), expected, TOLERANCE
    )


def test_risk_adjusted_admissions(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    totals = defaultdict(lambda: np.zeros(3))
    group_keys = cohort_df[
        ["entidad_residencia", "municipio_residencia", "sector"]
    ].astype(object)
    group_keys = group_keys.where(group_keys.notna(), None).itertuples(index=False)
    for (state, municipality, sector), label, risk in zip(
        group_keys, labels(cohort_df), Logit(cohort_df, weighted=False).risk(cohort_df)
    ):
        totals["state", state, None, None] += 1, label, risk
        totals["municipality", state, municipality, None] += 1, label, risk
        totals["sector", None, None, sector] += 1, label, risk
    expected = [
        (*group, int(n), int(observed), risk, observed / risk)
        for group, (n, observed, risk) in totals.items()
    ]
    assert_same_rows(
        monitoring.risk_adjusted_admissions_job(spark, data_dir), expected, TOLERANCE
    )


def test_holdout_model_is_fitted_on_training_rows_only(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    test_df = cohort_df[~is_training(cohort_df)]
    risks = nan_to_none(Logit(cohort_df[is_training(cohort_df)]).risk(test_df))
    expected = zip(
        test_df["id_registro"].tolist(),
        labels(test_df).tolist(),
        risks,
        predicted(risks),
    )
    assert_same_rows(
        modelling.holdout_predictions(spark, data_dir), expected, TOLERANCE
    )


def test_training_curves(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    risk = Logit(cohort_df).risk(cohort_df)
    label = labels(cohort_df)
    n_pos = int(label.sum())
    n_neg = int((1 - label).sum())
    expected = []
    for threshold_pct in range(101):
        tp, fp = (
            int((risk[label == target] >= threshold_pct / 100).sum())
            for target in (1, 0)
        )
        expected.append(
            (
                threshold_pct,
                n_pos,
                n_neg,
                tp,
                fp,
                tp / n_pos,
                fp / n_neg,
                tp / (tp + fp) if tp + fp else None,
            )
        )
    assert_same_rows(modelling.model_training_curves(spark, data_dir), expected)


def test_class_weighting_effect(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    train_df = cohort_df[is_training(cohort_df)]
    test_df = cohort_df[~is_training(cohort_df)]
    label, expected = labels(test_df), []
    for weighted in (False, True):
        risk = Logit(train_df, weighted=weighted).risk(test_df)
        is_correct = (risk > 0.5) == label
        expected.append(
            (
                weighted,
                len(test_df),
                risk.mean(),
                auroc(label, risk),
                is_correct.mean(),
                is_correct[label == 1].mean(),
            )
        )
    assert_same_rows(modelling.class_weighting_effect(spark, data_dir), expected, 1e-6)


def test_covariate_ablation(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    train_df = cohort_df[is_training(cohort_df)]
    test_df = cohort_df[~is_training(cohort_df)]
    specs = {"none": HOSPITALISATION} | {
        name: HOSPITALISATION.without(name) for name in HOSPITALISATION.covariates
    }
    risks = {
        name: Logit(train_df, spec).risk(test_df).round(12)
        for name, spec in specs.items()
    }
    label = labels(test_df)
    expected = [
        (name, len(test_df), auroc(label, risk), log_loss(label, risk))
        for name, risk in risks.items()
    ]
    assert_same_rows(modelling.covariate_ablation(spark, data_dir), expected, TOLERANCE)


def test_risk_calibration(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    train_df = cohort_df[is_training(cohort_df)]
    test_df = cohort_df[~is_training(cohort_df)]
    weighted = Logit(train_df).risk(test_df)
    prevalence = labels(train_df).mean()
    label = labels(test_df)
    calibrated = (
        weighted
        * prevalence
        / (weighted * prevalence + (1 - weighted) * (1 - prevalence))
    )
    expected = []
    for name, risk in {"weighted": weighted, "calibrated": calibrated}.items():
        bins = (10 * risk).astype(int)
        for bin_id in set(bins.tolist()):
            score = risk[bins == bin_id]
            observed = label[bins == bin_id]
            metrics = (score.mean(), observed.mean(), np.mean((score - observed) ** 2))
            expected.append(
                (name, bin_id, len(observed), int(observed.sum()), *metrics)
            )
    assert_same_rows(modelling.risk_calibration(spark, data_dir), expected, TOLERANCE)


def test_cross_validation_holds_each_fold_out_once(spark, awkward_dir):
    cohort_df = read_pandas_table(awkward_dir)
    folds = key_buckets(cohort_df) // 200 + 1
    expected = []
    for fold in range(1, 6):
        test_df = cohort_df[folds == fold]
        risk = Logit(cohort_df[folds != fold]).risk(test_df).round(12)
        label = labels(test_df)
        expected.append(
            (
                fold,
                len(test_df),
                auroc(label, risk),
                log_loss(label, risk),
                ((risk > 0.5) == label).mean(),
            )
        )
    assert_same_rows(
        modelling.cross_validated_metrics(spark, awkward_dir), expected, TOLERANCE
    )


def test_feature_selection_uses_anova_for_age_only(spark, data_dir):
    *indicators, age = (
        features.anova_feature_selection(spark, data_dir).orderBy("slot").collect()
    )
    with connect_duckdb(data_dir) as connection:
        chisq_rows = (
            connection.sql(CHISQ_FEATURE_SELECTION_SQL).order("slot").fetchall()
        )
        [(*_, f_statistic, p_value, selected)] = connection.sql(
            AGE_ANOVA_TEST_SQL
        ).fetchall()
    indicator_rows = [
        (row.feature, row.slot, row.statistic, row.dof, row.selected, row.new_slot)
        for row in indicators
    ]
    assert_same_rows(indicator_rows, chisq_rows[:-1])
    assert (age.feature, age.test, age.dof, age.selected) == (
        "edad",
        "anova",
        1,
        selected,
    )
    assert [age.statistic, age.p_value] == pytest.approx(
        [f_statistic, p_value], abs=1e-6
    )


def test_per_state_models(spark, data_dir):
    feature_names = [
        "edad",
        "sexo=HOMBRE",
        "diabetes=SI",
        "hipertension=SI",
        "obesidad=SI",
    ]
    expected = []
    for state, state_df in read_pandas_table(data_dir).groupby("entidad_residencia"):
        n_events = int(labels(state_df).sum())
        odds_ratios = [None] * 5
        if min(n_events, len(state_df) - n_events) >= 50:
            odds_ratios = np.exp(
                Logit(state_df, scaled=False, names=feature_names).solution[1:]
            ).tolist()
        expected.append((state, len(state_df), n_events, *odds_ratios))
    assert any(row[-1] for row in expected)
    assert_same_rows(modelling.per_state_models(spark, data_dir), expected, TOLERANCE)


def test_subject_scores_match_across_batch_export_and_streaming(spark, data_dir):
    subjects_df = read_pandas_table(data_dir, "test_subjects", "true")
    subjects_df["p1"] = Logit(read_pandas_table(data_dir)).risk(subjects_df)
    is_incomplete = subjects_df[list(HOSPITALISATION.covariates)].isna().any(axis=1)
    subjects_df["status"] = np.select(
        [is_incomplete, subjects_df["p1"].isna()], ["incomplete", "unseen"], "scored"
    ).tolist()
    risks = nan_to_none(subjects_df["p1"].to_numpy())
    expected = list(
        zip(
            subjects_df["subject_id"].tolist(),
            subjects_df["status"],
            risks,
            predicted(risks),
        )
    )
    assert_same_rows(
        modelling.persist_and_score_job(spark, data_dir), expected, TOLERANCE
    )
    assert_same_rows(
        modelling.exported_model_scores(spark, data_dir), expected, TOLERANCE
    )

    daily_groups = subjects_df.groupby([subjects_df["requested_at"].dt.date, "status"])[
        "p1"
    ]
    expected_daily = [
        (day, status, len(p1), p1.mean() if status == "scored" else None)
        for (day, status), p1 in daily_groups
    ]
    assert_same_rows(
        streams.stream_subject_scoring(spark, data_dir), expected_daily, TOLERANCE
    )


def test_refit_after_updates(spark, data_dir):
    subjects_df = read_pandas_table(data_dir, "test_subjects", "true")
    risks_before, risks_after = (
        nan_to_none(
            Logit(read_pandas_table(data_dir, f"({cases_sql})")).risk(subjects_df)
        )
        for cases_sql in (
            "SELECT DISTINCT * FROM case_records",
            CURRENT_CASES_UPSERT_SQL,
        )
    )
    expected = zip(subjects_df["subject_id"].tolist(), risks_before, risks_after)
    assert_same_rows(
        modelling.refit_after_updates(spark, data_dir), expected, TOLERANCE
    )


def test_random_split_preserves_all_cohort_rows(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    split_rows = features.random_holdout_split(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in split_rows],
        zip(cohort_df["id_registro"].tolist(), labels(cohort_df).tolist()),
    )
    for label in (0, 1):
        assignments = [row.side for row in split_rows if row.label == label]
        assert set(assignments) == {"train", "test"}
        assert_about_seventy_percent(assignments.count("train"), len(assignments))


def assert_summary_is_plausible(
    summary: list, cohort_df: pd.DataFrame, model: Logit
) -> None:
    label = labels(cohort_df)
    risk = model.risk(cohort_df)
    tolerance = sampling_error(label)
    assert sorted(row.label for row in summary) == [0, 1]
    for row in summary:
        assert (
            row.n_rows
            == (label == row.label).sum()
            == row.n_train + row.test_pred_0 + row.test_pred_1
        )
        assert_about_seventy_percent(row.n_train, row.n_rows)
        assert [row.auroc_train, row.auroc_test] == pytest.approx(
            [auroc(label, risk)] * 2, abs=tolerance
        )
        predicted_positive_rate = row.test_pred_1 / (row.n_rows - row.n_train)
        assert predicted_positive_rate == pytest.approx(
            (risk[label == row.label] > 0.5).mean(), abs=tolerance
        )


@pytest.mark.parametrize(
    ("query", "alpha"),
    [(modelling.train_report_job, None), (modelling.train_report_chisq_job, 0.05)],
)
def test_training_report(spark, data_dir, query, alpha):
    cohort_df = read_pandas_table(data_dir, f"({CSV_CASE_INGEST_SQL})", IS_COMPLETE)
    model = Logit(cohort_df, alpha=alpha)
    label = labels(cohort_df)
    summary = query(spark, data_dir).collect()
    assert_summary_is_plausible(summary, cohort_df, model)
    for row in summary:
        actual_mask = label == row.label
        predicted_mask = (model.risk(cohort_df) > 0.5) == row.label
        precision = actual_mask[predicted_mask].mean()
        recall = predicted_mask[actual_mask].mean()
        metrics = [
            precision,
            recall,
            2 * precision * recall / (precision + recall),
            predicted_mask[~actual_mask].mean(),
        ]
        assert [row.precision, row.recall, row.f1, row.fpr] == pytest.approx(
            metrics, abs=sampling_error(label)
        )
        assert row.class_weight == pytest.approx(
            1 - row.n_train / sum(class_row.n_train for class_row in summary)
        )
        assert alpha is None or row.selected == model.names


def test_baseline_trial(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    summary = modelling.unweighted_trial_job(spark, data_dir).collect()
    assert_summary_is_plausible(summary, cohort_df, Logit(cohort_df, weighted=False))


def assert_auroc_matches_reference(row, cohort_df: pd.DataFrame, model: Logit) -> None:
    expected_auroc = auroc(labels(cohort_df), model.risk(cohort_df))
    assert (row.n_rows, row.n_features) == (len(cohort_df), len(model.names))
    assert [row.auroc_train, row.auroc_test] == pytest.approx(
        [expected_auroc, expected_auroc], abs=sampling_error(labels(cohort_df))
    )


def test_model_comparison(spark, data_dir):
    cohort_df = read_pandas_table(data_dir)
    results = {
        row.model: row
        for row in modelling.chisq_model_comparison_job(spark, data_dir).collect()
    }
    assert set(results) == {"all_features", "chisq"}
    assert_auroc_matches_reference(results["all_features"], cohort_df, Logit(cohort_df))
    assert_auroc_matches_reference(
        results["chisq"], cohort_df, Logit(cohort_df, alpha=0.05)
    )
    assert_about_seventy_percent(results["chisq"].n_train, len(cohort_df))


def test_pneumonia_trial_is_excluded_from_model_selection(spark, data_dir):
    results = {
        row.trial: row for row in modelling.model_trials_job(spark, data_dir).collect()
    }
    assert set(results) == {"base", "plus_neumonia", "without_embarazo", "reduced"}
    for name, row in results.items():
        cohort_df = read_pandas_table(data_dir, where=IS_POSITIVE).dropna(
            subset=TRIALS[name].columns
        )
        model = Logit(cohort_df, TRIALS[name], alpha=0.05)
        assert_auroc_matches_reference(row, cohort_df, model)
        accuracy = ((model.risk(cohort_df) > 0.5) == labels(cohort_df)).mean()
        assert row.accuracy_train == pytest.approx(
            accuracy, abs=sampling_error(labels(cohort_df))
        )
        assert row.eligible == (name != "plus_neumonia")
    best_trial = min(
        (-row.auroc_test, name) for name, row in results.items() if row.eligible
    )[1]
    assert [name for name, row in results.items() if row.winner] == [best_trial]


def test_full_study_includes_results_from_every_stage(spark, data_dir, sample_dir):
    cohort_df = read_pandas_table(data_dir)
    positives_df = read_pandas_table(data_dir, where=IS_POSITIVE)
    results = {
        tuple(row[:3]): row.value
        for row in modelling.full_study_job(spark, data_dir).collect()
    }
    top_state = positives_df["entidad_residencia"].mode()[0]
    deaths = positives_df[positives_df["entidad_residencia"] == top_state][
        "fecha_defuncion"
    ].count()
    assert results["cleaning", "positives", "n_removed"] == len(positives_df) - len(
        cohort_df
    )
    assert results["classes", "HOSPITALIZADO", "share"] == pytest.approx(
        labels(cohort_df).mean()
    )
    assert results["ages", "all", "mean_edad"] == pytest.approx(
        cohort_df["edad"].mean()
    )
    assert results["conditions", "asma", "rate"] == pytest.approx(
        labels(cohort_df[cohort_df["asma"] == "SI"]).mean()
    )
    assert results["states", top_state, "deaths"] == deaths
    for name, model in {
        "all_features": Logit(cohort_df),
        "chisq": Logit(cohort_df, alpha=0.05),
    }.items():
        auroc_test = results["models", name, "auroc_test"]
        assert results["models", name, "n_features"] == len(model.names)
        assert auroc_test == pytest.approx(
            auroc(labels(cohort_df), model.risk(cohort_df)),
            abs=sampling_error(labels(cohort_df)),
        )
        assert auroc_test > 0.7 or data_dir != sample_dir


@pytest.mark.parametrize("tables", ["uniform_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries().values()
        if query.__module__ == modelling.__name__
    ]
    + [monitoring.risk_adjusted_admissions_job]
    + [streams.stream_subject_scoring],
)
def test_queries_handle_degenerate_training_data(spark, request, query, tables):
    rows = query(spark, request.getfixturevalue(tables)).collect()
    assert not any(
        isinstance(value, float) and math.isnan(value) for row in rows for value in row
    )
    assert rows or tables == "empty_dir"
