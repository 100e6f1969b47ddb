"""Tests for operator edge cases and options that no named query uses, with hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.invented import make_case, make_dataframe, november_date, update
from wardcast.operators import (
    crosstabs,
    curves,
    distribution,
    rates,
    sampling,
    series,
    versions,
)
from wardcast.operators.cohort import filter_by_values
from wardcast.operators.tallies import as_tally
from wardcast.runtime import create_small_df


def ages(spark, counts: dict[int, int]):
    rows = [("group", age, n, 0) for age, n in counts.items()]
    return create_small_df(spark, rows, "name string, age int, n bigint, events bigint")


def test_histogram_excludes_out_of_range_values_and_uses_left_closed_bins(spark):
    counts_df = ages(spark, {-1: 9, 0: 1, 10: 2, 30: 1, 31: 9})
    result_df = distribution.compute_histogram(
        counts_df, "age", ["name"], bins=3, limits=(0, 30)
    ).drop("name")
    assert_same_rows(
        result_df,
        [(0, 0.0, 10.0, 1, 0.025), (1, 10.0, 20.0, 2, 0.05), (2, 20.0, 30.0, 1, 0.025)],
    )


def test_box_stats_handle_counts_beyond_int_range(spark):
    large_count = 5 * 10**9
    counts_df = ages(
        spark, {0: 1, 30: large_count, 40: large_count, 50: large_count, 81: 2}
    )
    result_df = distribution.compute_box_stats(counts_df, "age", ["name"]).drop(
        "name", "mean_age"
    )
    assert_same_rows(result_df, [(3 * large_count + 3, 30.0, 40.0, 50.0, 0, 50, 2)])


def test_auroc_handles_pair_counts_beyond_long_range(spark):
    scale = 10**12
    counts_df = create_small_df(
        spark,
        [(0.9, 4 * scale, 3 * scale), (0.1, 4 * scale, scale)],
        "score double, n long, events long",
    )
    assert curves.compute_threshold_counts(counts_df, []).agg(
        curves.area_under_roc()
    ).first().auroc == pytest.approx(0.75)


def test_percentages_round_half_to_even(spark):
    rows = [("SI", "A", 1), ("SI", "B", 15), ("NO", "A", 3)]
    shares_df = crosstabs.compute_class_shares(
        create_small_df(spark, rows, "asma string, tipo_paciente string, n bigint"),
        ["asma"],
    )
    expected = [
        ("SI", "A", 6.2),
        ("SI", "B", 93.8),
        ("NO", "A", 100.0),
        ("NO", "B", 0.0),
    ]
    assert_same_rows(shares_df.select("value", "tipo_paciente", "pct"), expected)


@pytest.mark.parametrize(
    ("rank_by", "expected"),
    [
        ("all_rows", [("A", 2, 0), ("B", 2, 1)]),
        (
            "dated_rows",
            [
                ("C", 1, 1),
                ("C", 2, 1),
                ("C", 3, 2),
                ("B", 1, 0),
                ("B", 2, 1),
                ("B", 3, 1),
            ],
        ),
    ],
)
def test_top_series_ranks_by_all_rows_or_dated_rows(spark, rank_by, expected):
    days_by_state = {
        "A": [None, None, None],
        "C": [1, 3],
        "B": [2, None],
        None: [9, 9, 9, 9],
    }
    rows = [
        (state, day and date(2020, 6, day))
        for state in days_by_state
        for day in days_by_state[state]
    ]
    result_df = series.build_top_series(
        create_small_df(spark, rows, "state string, died date"),
        "state",
        "died",
        2,
        rank_by=rank_by,
    )
    assert_same_rows(
        result_df.selectExpr("state", "day(fecha)", "cumulative"), expected
    )


def test_filter_by_values_ignores_duplicate_and_null_filter_values(spark):
    df = create_small_df(spark, [("A",), ("A",), ("a",), (None,)], "state string")
    assert_same_rows(filter_by_values(df, "state", ["A", "A", None]), [("A",), ("A",)])


def test_condition_bitmask_round_trip_preserves_rates(spark):
    rows = [
        make_case(asma="SI", tabaquismo="SI"),
        make_case(asma="si", epoc=None),
        make_case(renal_cronica="SI"),
    ]
    counts_df = as_tally(make_dataframe(spark, "case_records", rows))
    decoded_df = rates.decode_condition_bitmask(
        counts_df.select(rates.encode_condition_bitmask(), "n", "events")
    )
    assert_same_rows(
        rates.condition_rates(decoded_df), rates.condition_rates(counts_df).collect()
    )


def test_published_totals_decrease_when_case_is_relocated_or_retracted(spark):
    cases_df = make_dataframe(
        spark, "case_records", [make_case(1), make_case(1), make_case(2)]
    )
    updates = [
        update(1, 3, day=1),
        update(2, 1, day=2, entidad_residencia="SUR", fecha_defuncion=november_date(1)),
        update(3, 2, day=5, resultado=None),
    ]
    totals_df = versions.compute_published_totals(
        cases_df, make_dataframe(spark, "case_updates", updates)
    )
    expected = [
        (1, "NORTE", 3, 0),
        (2, "NORTE", 2, 0),
        (5, "NORTE", 1, 0),
        (2, "SUR", 1, 1),
        (5, "SUR", 1, 1),
    ]
    assert_same_rows(totals_df.selectExpr("day(fecha)", "* EXCEPT (fecha)"), expected)


def test_fold_assignment_is_balanced_and_requires_at_least_two_folds(spark):
    fold_sizes_df = (
        spark.range(-2_000, 2_000).groupBy(sampling.assign_fold_by_key("id", 4)).count()
    )
    assert_same_rows(fold_sizes_df, [(fold, 1_000) for fold in (1, 2, 3, 4)])
    with pytest.raises(ValueError, match="folds"):
        sampling.assign_fold_by_key("id", 1)


def test_seeded_split_is_partition_invariant_and_samples_duplicates_independently(
    spark,
):
    df = spark.range(75_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS case_id", "'same' AS kind"
    )
    split_df, repartitioned_df, reseeded_df = (
        sampling.with_seeded_split(df.repartition(n_partitions), seed)
        for n_partitions, seed in [(2, 1), (8, 1), (8, 2)]
    )
    assert (
        split_df.exceptAll(repartitioned_df).isEmpty()
        and not split_df.exceptAll(reseeded_df).isEmpty()
    )
    assert (
        len(split_df.collect()) == 75_000
        and split_df.drop("side").exceptAll(df).isEmpty()
    )
    assert "ReusedExchange" in get_physical_plan(split_df)
    train_counts = dict(
        split_df.filter("side = 'train'")
        .groupBy(split_df.case_id.isNull())
        .count()
        .collect()
    )
    assert train_counts == pytest.approx({True: 17_500, False: 35_000}, abs=400)
