"""Tests for column expressions and tail probabilities. All edge-case strings are synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from wardcast.functions import sql
from wardcast.functions.arithmetic import (
    count_above,
    floor_to_multiple,
    logistic,
    softplus,
)
from wardcast.functions.distributions import (
    chi_square_tail,
    f_tail,
    normal_two_sided_p_value,
)
from wardcast.functions.parsing import parse_csv_line, iso_date_sql
from wardcast.runtime import create_small_df

fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate(
    spark, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate the expression for each input value, supplied as column ``x``."""
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


@fast_hypothesis_settings
@given(
    rows=st.lists(
        st.lists(st.text(',"aé \\\t', max_size=5), min_size=2, max_size=6),
        min_size=20,
        max_size=40,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parse_csv_line_round_trips_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert (
        evaluate(spark, parse_csv_line(col("x")), buffer.getvalue().splitlines())
        == rows
    )


def test_parse_csv_line_handles_malformed_lines(spark):
    expected = {
        "": [""],
        ",,": ["", "", ""],
        'a,"cut, off': ["a", "cut, off"],
        'a,"': ["a", ""],
        'say "hi",b': ['say "hi"', "b"],
        ' "a,b"': [' "a', 'b"'],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
    }
    assert evaluate(spark, parse_csv_line(col("x")), list(expected)) == list(
        expected.values()
    )


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2021-02-29",
        "2020-1-05",
        "2020",
        "05/01/2020",
        " 2020-01-05",
        "2020-01-05\n",
        "0000-01-05",
        "",
        None,
    ]
    assert (
        evaluate(spark, expr(iso_date_sql("x")), ["2020-02-29", *invalid_dates])
        == [date(2020, 2, 29)] + [None] * 9
    )


def test_sql_literals_round_trip_exactly(spark):
    texts = [
        "SE IGNORA",
        "",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "line\nbreak",
        "'); DROP TABLE x; --",
        "é",
    ]
    numbers = [0.1 + 0.2, -1e-300, 1e300, math.inf, 3.0]
    actual = (
        spark.range(1)
        .selectExpr(
            sql.array(map(sql.text, texts), "string"), sql.double_array_literal(numbers)
        )
        .first()
    )
    assert tuple(actual) == (texts, numbers)


@pytest.mark.parametrize("size", [0, 1, 7, 8])
def test_count_above_matches_brute_force(spark, size):
    edges = list(range(size, 0, -1))
    values = [step / 2 for step in range(20)]
    actual = evaluate(
        spark,
        count_above(expr(sql.double_array_literal(edges)), col("x"), size),
        values,
        "double",
    )
    assert actual == [sum(edge > value for edge in edges) for value in values]


def test_floor_to_multiple_rounds_negative_values_down(spark):
    assert evaluate(
        spark, floor_to_multiple("x", 10), [-11, -10, -1, 0, 19], "int"
    ) == [-20, -10, -10, 0, 10]


def test_extreme_log_odds_do_not_overflow(spark):
    log_odds = [-1e4, 0.0, 1e4]
    assert evaluate(spark, logistic(col("x")), log_odds, "double") == [0.0, 0.5, 1.0]
    assert evaluate(spark, softplus(col("x")), log_odds, "double") == pytest.approx(
        [0.0, math.log(2), 1e4]
    )


@pytest.mark.parametrize(
    ("dof", "critical"),
    [(1, 3.841), (2, 5.991), (5, 11.070), (30, 43.773), (100, 124.342)],
)
def test_chi_square_tail_at_five_percent_critical_values(dof, critical):
    assert chi_square_tail(critical, dof) == pytest.approx(0.05, abs=2e-5)


@pytest.mark.parametrize(
    ("dof", "critical"), [(1, 161.448), (10, 4.9646), (120, 3.9201), (10**12, 3.8415)]
)
def test_f_tail_at_five_percent_critical_values(dof, critical):
    assert f_tail(critical, dof) == pytest.approx(0.05, abs=2e-5)


def test_tail_probabilities_at_extreme_values():
    assert (
        chi_square_tail(0, 3)
        == chi_square_tail(9.0, 0)
        == f_tail(0, 3)
        == normal_two_sided_p_value(0)
        == 1
    )
    assert (
        chi_square_tail(1e12, 120)
        == f_tail(1e12, 10**6)
        == normal_two_sided_p_value(-1e3)
        == 0
    )


@pytest.mark.parametrize("statistic", [1e-9, 0.3, 4.0, 30.0])
def test_f_tail_matches_closed_forms_and_normal_limit(statistic):
    assert f_tail(statistic, 1) == pytest.approx(
        2 / math.pi * math.atan(statistic**-0.5), rel=1e-11
    )
    assert f_tail(statistic, 2) == pytest.approx(
        1 - math.sqrt(statistic / (2 + statistic)), rel=1e-11
    )
    assert f_tail(statistic, 10**15) == pytest.approx(
        normal_two_sided_p_value(math.sqrt(statistic)), rel=1e-11
    )
    assert f_tail(statistic, 10**7) == pytest.approx(
        f_tail(statistic, 10**7 + 1), rel=1e-11
    )
