"""Tests for the physical plan properties that determine query performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.comparing import get_physical_plan
from wardcast.plans import cohort, features, ingest, modelling, places, profile, scorers


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(places.top_municipalities(spark, small_dir))
    assert "EqualNullSafe(resultado,Positivo SARS-CoV-2)" in plan
    assert (
        "ReadSchema: struct<resultado:string,entidad_residencia:string,municipio_residencia:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        cohort.null_counts_by_column,
        cohort.distinct_values,
        profile.covariate_class_tables,
        profile.condition_rates_ranked,
        profile.condition_rates_by_age_and_sex,
        scorers.metrics_by_label,
    ],
)
def test_multi_column_aggregations_use_one_scan_and_one_shuffle(
    spark, small_dir, query
):
    operators = parse_plan_operators(get_physical_plan(query(spark, small_dir)))
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize(
    "query",
    [
        profile.age_box_stats,
        profile.age_histograms,
        places.top_states_wide_series,
        places.top_municipality_series,
    ],
)
def test_window_functions_run_after_aggregation(spark, small_dir, query):
    operators = parse_plan_operators(get_physical_plan(query(spark, small_dir)))
    assert operators.count("Scan") == 1
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Window")
    )


@pytest.mark.parametrize(
    "query",
    [
        features.scaled_feature_vectors,
        features.subject_encoding,
        modelling.persist_and_score_job,
    ],
)
def test_encoding_and_scoring_use_only_projections_and_filters(spark, small_dir, query):
    assert set(parse_plan_operators(get_physical_plan(query(spark, small_dir)))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


def test_raw_text_is_parsed_once_in_the_jvm(spark, small_dir):
    csv_plan = get_physical_plan(ingest.csv_rejected_lines(spark, small_dir))
    json_plan = get_physical_plan(ingest.api_records_flatten(spark, small_dir))
    assert csv_plan.count("regexp_extract_all(") == 1
    [parsing_step] = [line for line in json_plan.splitlines() if "from_json(" in line]
    primary_fields = ["pages"]
    fallback_fields = ["pages", "fields"]
    assert (
        re.findall(r"from_json\(StructField\((\w+)", parsing_step)
        == primary_fields + fallback_fields
    )
    assert "Python" not in csv_plan + json_plan
