"""Tests of queries on small synthetic datasets, with hand-calculated expected results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.invented import (
    make_case,
    make_dataframe,
    november_date,
    page,
    record,
    score,
    subject,
    update,
    write_tables,
)
from wardcast.jobs.exploration import chart_states_by_name
from wardcast.plans import history, ingest, monitoring, places, profile, scorers
from wardcast.schema import AMBULATORY, HOSPITALISED

HOSPITALISED_FIELDS = {"tipo_paciente": HOSPITALISED}


def june_date(day: int) -> date:
    return date(2020, 6, day)


@pytest.fixture
def run(spark, tmp_path) -> Callable:
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_weekly_and_cumulative_rates_use_monday_week_start(run):
    cases = [
        make_case(fecha_sintomas=june_date(1), **HOSPITALISED_FIELDS),
        make_case(fecha_sintomas=june_date(7)),
        make_case(fecha_sintomas=june_date(22)),
    ]
    excluded_cases = [
        make_case(fecha_sintomas=None),
        make_case(tipo_paciente=None),
        make_case(resultado="Pendiente", **HOSPITALISED_FIELDS),
    ]
    expected = [
        ("NORTE", june_date(1), 2, 1, 0.5, 0.5),
        ("NORTE", june_date(22), 1, 0, 0.0, 1 / 3),
    ]
    assert_same_rows(
        run(places.weekly_hospitalisation_rate, case_records=cases + excluded_cases),
        expected,
    )


def test_national_rate_includes_cases_with_null_state(run):
    cases = [
        make_case(asma="SI", **HOSPITALISED_FIELDS),
        make_case(asma="SI", epoc="SI"),
        make_case(asma="SI", entidad_residencia=None),
    ]
    actual_df = run(profile.condition_rates_by_state, case_records=cases)
    expected = [
        ("NORTE", "asma", 2, 1, 0.5, 1, 1 / 3),
        ("NORTE", "epoc", 1, 0, 0.0, 2, 0.0),
    ]
    assert_same_rows(
        actual_df.filter("rate_rank <= 3"),
        [*expected, ("NORTE", "cardiovascular", 0, 0, None, 3, None)],
    )
    assert actual_df.count() == 11


def test_as_of_cohort_excludes_updates_arriving_after_cutoff(run):
    updates = [
        update(1, 1, day=16, edad=41),
        update(2, 2, day=10, resultado="Pendiente"),
        update(3, 3, day=16, days_late=1, edad=43),
        update(4, 4, day=2, edad=44),
        update(5, 1, day=30, edad=45),
    ]
    actual_df = run(
        history.cohort_as_of_day,
        case_records=[make_case(1), make_case(2), make_case(3), make_case(3)],
        case_updates=updates,
    )
    assert_same_rows(
        actual_df.select("id_registro", "update_id", "edad"),
        [(1, 1, 41), (3, None, 40), (4, 4, 44)],
    )


def test_best_f1_breaks_ties_by_higher_threshold(run):
    outcome_by_score = {
        0.9: HOSPITALISED,
        0.8: AMBULATORY,
        0.7: AMBULATORY,
        0.6: HOSPITALISED,
        99.0: HOSPITALISED,
    }
    scores = [
        score(case_id, *item) for case_id, item in enumerate(outcome_by_score.items())
    ] + [score(9, 0.5, AMBULATORY, "b")]
    assert_same_rows(
        run(scorers.best_f1_threshold, triage_scores=scores),
        [("tool", 0.9, 1, 0, 1, 2 / 3)],
    )


def test_duplicate_cases_do_not_fan_out_scores(run):
    scores = [
        score(1, 0.6, HOSPITALISED),
        *(score(*item, AMBULATORY) for item in {2: 0.6, 3: 0.2, 4: 0.9}.items()),
    ]
    actual_df = run(
        scorers.evaluation_by_state,
        case_records=[make_case(1), make_case(1), make_case(2), make_case(3)],
        triage_scores=scores,
    )
    assert_same_rows(
        actual_df,
        [("tool", "NORTE", 1, 2, 2 / 3, 0.75), ("tool", None, 0, 1, 0.0, None)],
    )


def test_reconciliation_distinguishes_mismatches_from_missing_values(run):
    api_cases = [
        make_case(1),
        make_case(1, edad=41),
        make_case(1, edad=None),
        make_case(2),
        make_case(2, edad=None),
        make_case(3),
    ]
    pages = [
        page(1, list(map(record, api_cases))),
        page(2, [record(make_case(1))], 500),
    ]
    actual_df = run(
        ingest.api_case_reconciliation,
        case_records=[make_case(1), make_case(1), make_case(2, edad=None)],
        api_pages=pages,
    )
    expected = [("edad", 2, 1, 1, 1, 1), ("sexo", 5, 0, 0, 0, 1)]
    assert_same_rows(actual_df.filter("column_name IN ('edad', 'sexo')"), expected)


def test_covariate_drift_matches_hand_calculation(run):
    cohort = [
        make_case(edad=5),
        make_case(edad=45),
        make_case(edad=45),
        make_case(edad=49),
        make_case(edad=80, sexo=None),
    ]
    subjects = [
        subject(0, edad=-3),
        subject(3, edad=40),
        subject(6, edad=None),
        subject(1, edad=None),
    ]
    actual_df = run(
        monitoring.subject_covariate_drift, case_records=cohort, test_subjects=subjects
    )
    expected = [
        (november_date(1), "edad", 3, 1, 1, 0.5),
        (november_date(2), "edad", 1, 1, 0, None),
    ]
    assert_same_rows(actual_df.filter("column_name = 'edad'"), expected)


def test_wide_series_use_state_names(run):
    special_char_state = "a.b `C`, d "
    cases = [
        make_case(fecha_sintomas=june_date(2), fecha_defuncion=june_date(9)),
        make_case(fecha_sintomas=june_date(1)),
    ]
    cases += [
        make_case(fecha_sintomas=june_date(2), entidad_residencia=special_char_state),
        make_case(entidad_residencia=None),
    ]
    expected_counts = {
        ("cases", "daily", june_date(1)): [1, 0],
        ("cases", "daily", june_date(2)): [1, 1],
        ("cases", "cumulative", june_date(1)): [1, 0],
        ("cases", "cumulative", june_date(2)): [2, 1],
        ("deaths", "daily", june_date(9)): [1, 0],
        ("deaths", "cumulative", june_date(9)): [1, 0],
    }
    expected = [
        (*key, ["NORTE", special_char_state], state_counts)
        for key, state_counts in expected_counts.items()
    ]
    assert_same_rows(run(places.named_state_series_job, case_records=cases), expected)


def test_wide_series_sort_by_date_and_resolve_column_name_collisions(spark, tmp_path):
    cases = [
        make_case(fecha_sintomas=june_date(day), sector=name)
        for day, name in [(3, "sur"), (1, "SUR"), (2, "")]
    ]
    chart_states_by_name(
        make_dataframe(spark, "case_records", cases), str(tmp_path), place="sector"
    )
    actual = pq.read_table(tmp_path / "cases_daily").to_pydict()
    assert actual == {
        "fecha": [june_date(1), june_date(2), june_date(3)],
        "_": [0, 1, 0],
        "SUR": [1, 0, 0],
        "sur_": [0, 0, 1],
    }


def test_wide_series_are_empty_for_empty_input(run):
    assert run(places.named_state_series_job).collect() == []
