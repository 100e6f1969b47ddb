"""Tests for model fitting on a synthetic cohort with known effects, solver edge cases and model persistence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from tests.comparing import assert_same_rows
from tests.invented import make_case, make_dataframe
from wardcast.models import newton
from wardcast.models.encoding import Encoding
from wardcast.models.fitting import fit_logistic
from wardcast.models.inference import BinomialModel
from wardcast.models.patterns import (
    count_patterns,
    count_holdout_patterns,
    split_patterns,
)
from wardcast.models.regional import compute_regional_odds_ratios
from wardcast.models.selection import FeatureScreening
from wardcast.models.store import ModelStore
from wardcast.models.training import TrainingConfig, train, train_on_rows
from wardcast.operators.tallies import as_tally
from wardcast.runtime import create_small_df
from wardcast.schema import CASE_SCHEMA, HOSPITALISED
from wardcast.spec import HOSPITALISATION, HOSPITALISATION_FORMULA, StudySpec

PLANTED_EFFECT_SPEC = StudySpec(
    "ward", "in", categorical=("smoker", "coin"), numeric=("age",)
)
SINGLE_FEATURE_SPEC = StudySpec("ward", "in", categorical=("kind",))


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic cohort with log-odds of -3 + 0.03 * age + 1 for smokers. `coin` has no effect."""
    cohort_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id",
        "int(rand(1) * 90) AS age",
        "if(rand(20) < 0.6, 'yes', 'no') AS smoker",
        "rand(300) AS luck",
    )
    label_expr = "if(luck < 1 / (1 + exp(3 - 0.03 * age - int(smoker = 'yes'))), 'in', 'out') AS ward"
    return cohort_df.selectExpr(
        "*", label_expr, "explode(array('heads', 'tails')) AS coin"
    )


def fit_counts(spark, counts: list[tuple], weighted: bool = False):
    """Fit a model with one categorical feature to (kind, n, events) rows; return the fit and each level's risk."""
    counts_df = create_small_df(spark, counts, "kind string, n bigint, events bigint")
    fit = fit_logistic(
        counts_df, Encoding.learn(counts_df, SINGLE_FEATURE_SPEC), weighted
    )
    return fit, [row.p1 for row in fit.model.score(counts_df).collect()]


def names(encoding: Encoding) -> list[str]:
    return [feature.name for feature in encoding.features]


def test_recovers_known_coefficients(planted):
    terms = dict(
        train_on_rows(
            planted, TrainingConfig(PLANTED_EFFECT_SPEC, weighted=False, scaled=False)
        ).model.terms
    )
    assert terms.pop("age") == pytest.approx(0.03, abs=0.002)
    assert terms == pytest.approx(
        {"intercept": -3, "smoker=yes": 1, "coin=heads": 0}, abs=0.1
    )


def test_calibration_corrects_for_class_weights(planted):
    fit = train_on_rows(planted, TrainingConfig(PLANTED_EFFECT_SPEC))
    mean_risks = [
        avg(model.probability()) for model in (fit.model, fit.calibrated_model)
    ]
    weighted, calibrated = planted.agg(*mean_risks).first()
    assert calibrated == pytest.approx(fit.events / fit.n, abs=0.002)
    assert weighted > calibrated + 0.1


def test_top_k_selection_can_keep_noise_that_significance_test_drops(planted):
    screening = FeatureScreening.run(
        as_tally(planted, PLANTED_EFFECT_SPEC), PLANTED_EFFECT_SPEC
    )
    assert names(screening.select(limit=50)) == ["smoker=yes", "coin=heads", "age"]
    assert names(screening.select(limit=2)) == ["smoker=yes", "age"]
    assert names(screening.select(alpha=0.05)) == ["smoker=yes", "age"]


def test_anova_detects_age_trend_that_chi_square_misses(spark):
    counts_df = create_small_df(
        spark,
        [(age, 4, 1 + (age >= 50)) for age in range(100)],
        "age int, n bigint, events bigint",
    )
    spec = StudySpec("ward", "in", numeric=("age",))
    assert names(FeatureScreening.run(counts_df, spec).select(alpha=0.05)) == []
    assert names(
        FeatureScreening.run(counts_df, spec, numeric_test="anova").select(alpha=0.05)
    ) == ["age"]


def test_encoding_uses_test_rows_only_when_configured(planted):
    is_training = col("id") < 40_000
    df = planted.withColumn("coin", when(is_training, col("coin")).otherwise("edge"))
    patterns = count_holdout_patterns(df, PLANTED_EFFECT_SPEC, is_training)
    assert train(patterns, TrainingConfig(PLANTED_EFFECT_SPEC)).model.encoding.levels[
        "coin"
    ] == ("heads", "tails")
    assert (
        "edge"
        in train(
            patterns, TrainingConfig(PLANTED_EFFECT_SPEC, prepare_on_all_rows=True)
        ).model.encoding.levels["coin"]
    )


def test_fit_is_accurate_with_highly_skewed_category_counts(spark):
    counts = [
        ("flood", 10**12, 3 * 10**11),
        ("rare event", 10**9, 10),
        ("handful", 8, 6),
    ]
    fit, risks = fit_counts(spark, counts)
    assert risks == pytest.approx([events / n for _, n, events in counts], rel=1e-7)
    assert fit.converged


def test_class_weights_balance_labels_with_positive_majority(spark):
    fit, risks = fit_counts(spark, [("only", 100, 90)], weighted=True)
    assert fit.balancing_ratio == pytest.approx(0.1) and risks == pytest.approx([0.5])


@pytest.mark.parametrize("scale", [100, 10**11])
def test_separated_level_does_not_affect_other_predictions(spark, scale):
    fit, risks = fit_counts(
        spark, [("a", 5 * scale, scale), ("b", 3 * scale, 2 * scale), ("stray", 3, 0)]
    )
    assert risks == pytest.approx([0.2, 2 / 3, 0], abs=1e-6)
    assert not fit.converged


def test_supports_non_string_categories(planted):
    df = planted.withColumn("smoker", col("smoker") == "yes")
    model = train_on_rows(df, TrainingConfig(PLANTED_EFFECT_SPEC)).model
    assert dict(model.terms)["smoker=true"] == pytest.approx(1, abs=0.1)
    assert model.score(df).filter("status != 'scored'").isEmpty()


def test_predictions_are_accurate_with_collinear_features(planted):
    spec = StudySpec("ward", "in", categorical=("smoker", "twin"))
    df = planted.withColumn("twin", col("smoker"))
    scored_df = train_on_rows(df, TrainingConfig(spec, weighted=False)).model.score(df)
    for _, risk, rate in (
        scored_df.groupBy("smoker").agg(avg("p1"), avg(spec.label())).collect()
    ):
        assert risk == pytest.approx(rate, abs=1e-4)


@pytest.mark.parametrize("levels", [100, 600])
def test_fits_high_cardinality_feature(spark, levels):
    counts = [(f"place {index}", 50 + index, 5 + index % 40) for index in range(levels)]
    fit, risks = fit_counts(spark, counts)
    assert risks == pytest.approx([events / n for _, n, events in counts], abs=1e-9)
    ref_var, *level_vars = (1 / events + 1 / (n - events) for _, n, events in counts)
    assert fit.std_errors == pytest.approx(
        np.sqrt([ref_var, *(ref_var + var for var in reversed(level_vars))]).tolist()
    )


def test_only_separated_level_has_null_standard_error(planted):
    rare_level_df = planted.limit(1).withColumns(
        {"smoker": lit("yes!"), "ward": lit("out")}
    )
    baseline, separated = (
        BinomialModel(df, "ward ~ smoker + age", "in")
        for df in (planted, planted.union(rare_level_df))
    )
    assert (
        baseline.fit.converged
        and separated.fit.open_terms == ["smoker=yes!"]
        and not separated.summary().first().converged
    )
    assert_same_rows(
        separated.terms().filter("std_error IS NOT NULL"),
        baseline.terms().collect(),
        1e-7,
    )


def test_separated_reference_level_preserves_standard_errors_of_other_columns(planted):
    rare_level_df = planted.limit(1).withColumns(
        {"smoker": lit(" no"), "ward": lit("in")}
    )
    fit = BinomialModel(
        planted.union(rare_level_df), "ward ~ smoker + coin + age", "in"
    ).fit
    assert fit.open_terms == ["intercept", "smoker=no", "smoker=yes"]


def test_only_collinear_terms_are_flagged(planted):
    fit = BinomialModel(
        planted.withColumn("months", 12 * col("age")),
        "ward ~ smoker + age + months",
        "in",
    ).fit
    assert fit.open_terms == ["age", "months"]


@pytest.mark.parametrize("scaled", [False, True])
@pytest.mark.parametrize("absurd", [(999_999_999, 1, 1), (-999_999_999, 1, 0)])
def test_age_outlier_does_not_cause_false_convergence(spark, absurd, scaled):
    counts_df = create_small_df(
        spark,
        [(30, 100, 20), (31, 100, 50), absurd],
        "age int, n bigint, events bigint",
    )
    fit = fit_logistic(
        counts_df,
        Encoding.learn(counts_df, StudySpec("ward", "in", numeric=("age",)), scaled),
        weighted=False,
    )
    assert [row.p1 for row in fit.model.score(counts_df).collect()] == pytest.approx(
        [0.2, 0.5, absurd[2]], abs=1e-6
    )
    assert fit.converged
    assert fit.model.coefficients[0] / fit.std_errors[1] == pytest.approx(
        math.log(4) / math.sqrt(1 / 16 + 1 / 25)
    )


def test_fit_raises_when_iteration_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    with pytest.raises(newton.NotConverged, match="after 1 steps"):
        fit_counts(spark, [("a", 100, 1), ("b", 100, 90)])


def test_feature_screening_supports_high_cardinality_numeric_column(spark):
    counts_df = spark.range(100_000).selectExpr(
        "id / 7 AS dose", "2L AS n", "2 * (id % 2) AS events"
    )
    [result] = FeatureScreening.run(
        counts_df, StudySpec("ward", "in", numeric=("dose",))
    ).tests
    assert (result.statistic, result.dof, result.p_value) == (
        pytest.approx(200_000),
        99_999,
        0,
    )


def test_seeded_split_is_independent_of_partitioning(planted):
    two_partitions, eight_partitions, reseeded = (
        split_patterns(
            count_patterns(
                planted.repartition(n_partitions), PLANTED_EFFECT_SPEC
            ).repartition(n_partitions),
            PLANTED_EFFECT_SPEC,
            seed,
        ).collect()
        for n_partitions, seed in [(2, 1), (8, 1), (8, 2)]
    )
    assert_same_rows(two_partitions, eight_partitions)
    assert sorted(two_partitions) != sorted(reseeded)


def test_high_count_pattern_is_split_proportionally(spark):
    counts_df = create_small_df(
        spark, [("a", 1_000_001, 250_000)], "kind string, n bigint, events bigint"
    )
    test, training = (
        split_patterns(counts_df, SINGLE_FEATURE_SPEC, seed=1).orderBy("side").collect()
    )
    assert (test.n + training.n, test.events + training.events) == (1_000_001, 250_000)
    assert (training.n, training.events) == pytest.approx((700_000, 175_000), abs=1_500)


def test_exceeding_max_levels_raises_instead_of_truncating(planted):
    with pytest.raises(ValueError, match="more than 50 categories"):
        train_on_rows(
            planted,
            TrainingConfig(
                StudySpec("ward", "in", categorical=("age",)), max_levels=50
            ),
        )


def test_separated_region_has_finite_odds_ratios_and_does_not_affect_others(spark):
    def make_cases(state: str, count: int, **overrides) -> list[dict]:
        return [make_case(entidad_residencia=state, **overrides)] * count

    admitted = {"tipo_paciente": HOSPITALISED}
    rows = (
        make_cases("APART", 60, edad=30)
        + make_cases("APART", 60, edad=31, **admitted)
        + make_cases("APART", 1, edad=999, **admitted)
    )
    rows += make_cases("MIXED", 80) + make_cases("MIXED", 20, **admitted)
    rows += make_cases("MIXED", 40, diabetes="SI") + make_cases(
        "MIXED", 40, diabetes="SI", **admitted
    )
    rows += make_cases("SMALL", 90) + make_cases("SMALL", 49, **admitted)
    odds_ratios_df = compute_regional_odds_ratios(
        as_tally(make_dataframe(spark, "case_records", rows)), "entidad_residencia"
    )
    separated, mixed, small = odds_ratios_df.orderBy("entidad_residencia").collect()
    assert np.isfinite(separated[3:]).all()
    assert mixed[1:] == pytest.approx((180, 60, 1, 1, 4, 1, 1))
    assert small[1:] == (139, 49, None, None, None, None, None)


def test_regional_fit_converges_with_age_outlier(spark):
    counts = [(30, 100, 20), (31, 100, 50), (2_000_000_000, 1, 1)]
    counts_df = create_small_df(spark, counts, "edad int, n bigint, events bigint")
    constant_columns = dict.fromkeys(
        ["state", "sexo", "diabetes", "hipertension", "obesidad"], lit("NO")
    )
    assert compute_regional_odds_ratios(
        counts_df.withColumns(constant_columns), "state"
    ).first().or_edad == pytest.approx(4)


def test_saved_model_versions_round_trip_exactly(spark, planted, tmp_path):
    models = [
        train_on_rows(planted, TrainingConfig(PLANTED_EFFECT_SPEC, alpha=alpha)).model
        for alpha in (None, 0.05)
    ]
    assert [ModelStore(spark, str(tmp_path)).save(model) for model in models] == [0, 1]

    store = ModelStore(spark, str(tmp_path))
    assert [store.load(0), store.load()] == models
    with pytest.raises(FileNotFoundError, match=r"\[0, 1\]"):
        store.load(2)


def test_scoring_does_not_clip_or_impute_inputs(spark, planted):
    model = train_on_rows(
        planted,
        TrainingConfig(PLANTED_EFFECT_SPEC, weighted=False, scaled=False, alpha=0.05),
    ).model
    terms = dict(model.terms)
    subjects = [
        ("no", "heads", 200),
        ("no", "edge", 1),
        ("YES", "heads", None),
        (None, "edge", 1),
    ]
    scored_df = model.score(
        create_small_df(spark, subjects, "smoker string, coin string, age int")
    )
    unclipped_risk = 1 / (1 + math.exp(-terms["intercept"] - 200 * terms["age"]))
    expected = [
        (unclipped_risk, "scored", 1),
        (None, "unseen", None),
        *[(None, "incomplete", None)] * 2,
    ]
    assert_same_rows(scored_df.select("p1", "status", "prediction"), expected)


def test_hospitalisation_formula_parses_to_hospitalisation_spec():
    assert (
        StudySpec.from_formula(HOSPITALISATION_FORMULA, CASE_SCHEMA, HOSPITALISED)
        == HOSPITALISATION
    )


@pytest.mark.parametrize(
    "formula",
    ["tipo_paciente", "tipo_paciente ~ peso", "sexo ~ sexo", "sexo ~ asma * edad"],
)
def test_rejects_invalid_formula(formula):
    with pytest.raises(ValueError):
        StudySpec.from_formula(formula, CASE_SCHEMA, HOSPITALISED)
