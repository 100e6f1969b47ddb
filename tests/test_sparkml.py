"""Tests that results computed from aggregated counts match ``pyspark.ml`` stages run on row-level data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import (
    MinMaxScaler,
    RFormula,
    StringIndexer,
    UnivariateFeatureSelector,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from wardcast.models import sparkml
from wardcast.models.encoding import Encoding
from wardcast.models.selection import FeatureScreening
from wardcast.models.training import TrainingConfig, train_on_rows
from wardcast.operators import confusion, curves
from wardcast.operators.sampling import with_class_weights
from wardcast.operators.tallies import as_tally
from wardcast.plans.inputs import read_cohort_tally
from wardcast.sources.tables import read_table
from wardcast.spec import HOSPITALISATION


@pytest.fixture(scope="module")
def cohort(spark, sample_dir):
    """Return the labelled cohort with a feature vector built by ``RFormula``."""
    labelled_df = read_cohort_tally(spark, sample_dir).select(
        "*", HOSPITALISATION.label()
    )
    return (
        RFormula(formula=f"label ~ {' + '.join(HOSPITALISATION.covariates)}")
        .fit(labelled_df)
        .transform(labelled_df)
    )


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    valid_df = read_table(spark, sample_dir, "triage_scores").filter(
        confusion.is_usable_score()
    )
    labelled_df = with_class_weights(
        as_tally(valid_df).select("*", HOSPITALISATION.label())
    )
    return labelled_df.withColumn(
        "prediction", confusion.prediction(labelled_df.score).cast("double")
    )


def test_category_levels_match_string_indexer(cohort):
    columns = list(HOSPITALISATION.categorical)
    indexer = StringIndexer(
        inputCols=columns, outputCols=[f"code_{column}" for column in columns]
    ).fit(cohort)
    assert list(Encoding.learn(cohort, HOSPITALISATION).levels.values()) == list(
        map(tuple, indexer.labelsArray)
    )


def test_scaled_vectors_match_min_max_scaler(cohort):
    scaled_df = (
        MinMaxScaler(inputCol="features", outputCol="scaled")
        .fit(cohort)
        .transform(cohort)
    )
    comparison_df = scaled_df.select(
        Encoding.learn(cohort, HOSPITALISATION, scaled=True).dense(),
        vector_to_array("scaled"),
    )
    np.testing.assert_allclose(*zip(*comparison_df.collect()))


def test_chi_square_selection_matches_spark_ml(cohort):
    screening = FeatureScreening.run(cohort, HOSPITALISATION)
    expected_df = ChiSquareTest.test(cohort, "features", "label", flatten=True)
    actual = [
        (index, test.p_value, test.dof, test.statistic)
        for index, test in enumerate(screening.tests)
    ]
    assert_same_rows(actual, expected_df.collect())

    selector = UnivariateFeatureSelector(outputCol="kept", selectionMode="fpr")
    selected_indices = (
        selector.setFeatureType("categorical")
        .setLabelType("categorical")
        .fit(cohort)
        .selectedFeatures
    )
    assert screening.select(alpha=0.05).features == tuple(
        screening.encoding.features[index] for index in sorted(selected_indices)
    )


def test_weighted_fit_matches_logistic_regression(cohort):
    weighted_df = with_class_weights(cohort)
    reference_model = LogisticRegression(
        weightCol="class_weight", tol=1e-12, maxIter=300
    ).fit(weighted_df)
    model = train_on_rows(cohort, TrainingConfig(scaled=False)).model
    comparison_df = reference_model.transform(weighted_df).select(
        model.probability(), vector_to_array("probability")[1]
    )
    np.testing.assert_allclose(*zip(*comparison_df.collect()), atol=1e-4)


def test_area_under_roc_matches_binary_evaluator(scores):
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scores)
    assert curves.compute_threshold_counts(scores, []).agg(
        curves.area_under_roc()
    ).first().auroc == pytest.approx(expected)


@pytest.mark.parametrize(("weighted", "label"), [(False, 0), (True, 1)])
def test_label_metrics_match_multiclass_evaluator(scores, weighted, label):
    confusion_df = confusion.add_weighted_counts(
        confusion.compute_confusion_counts(scores, []), []
    )
    metrics_df = confusion.compute_label_metrics(confusion_df, ["weighted"], beta=2.0)
    actual = metrics_df.filter(
        (metrics_df.weighted == weighted) & (metrics_df.label == label)
    ).first()
    evaluator = MulticlassClassificationEvaluator(
        weightCol="class_weight" if weighted else "n", metricLabel=label, beta=2.0
    )
    metric_names = [
        "precisionByLabel",
        "recallByLabel",
        "fMeasureByLabel",
        "falsePositiveRateByLabel",
        "accuracy",
    ]
    expected = [evaluator.setMetricName(name).evaluate(scores) for name in metric_names]
    assert [
        actual.precision,
        actual.recall,
        actual.f_beta,
        actual.fpr,
        actual.accuracy,
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "dropped",
    [(), ("edad",), HOSPITALISATION.categorical],
    ids=["all", "indicators", "age"],
)
def test_saved_vectoriser_matches_encoding_on_edge_cases(
    spark, awkward_dir, tmp_path, dropped
):
    encoding = Encoding.learn(
        read_cohort_tally(spark, awkward_dir),
        HOSPITALISATION.without(*dropped),
        scaled=True,
    )
    subjects_df = read_table(spark, awkward_dir, "test_subjects")
    sparkml.vectoriser(encoding).save(str(tmp_path / "vectoriser"))
    encoded_df = PipelineModel.load(str(tmp_path / "vectoriser")).transform(subjects_df)
    assert encoded_df.columns == [*subjects_df.columns, "features"]
    actual, expected = zip(
        *encoded_df.select(vector_to_array("features"), encoding.dense()).collect()
    )
    np.testing.assert_array_equal(actual, np.array(expected, float))


def test_saved_classifier_works_as_standard_pipeline_model(spark, cohort, tmp_path):
    model = train_on_rows(cohort).model
    sparkml.classifier(spark, model).save(str(tmp_path / "classifier"))
    loaded_model = PipelineModel.load(str(tmp_path / "classifier"))
    assert_same_rows(sparkml.get_coefficients(loaded_model), model.terms, 1e-12)

    threshold_counts_df = curves.compute_threshold_counts(
        cohort.withColumn("score", model.log_odds()), []
    )
    auroc = BinaryClassificationEvaluator().evaluate(loaded_model.transform(cohort))
    assert auroc == pytest.approx(
        threshold_counts_df.agg(curves.area_under_roc()).first().auroc, abs=1e-3
    )

    stale_df = loaded_model.transform(cohort).withColumns(
        {"p1": lit(0.99), "status": lit("old")}
    )
    rescored_df = loaded_model.transform(stale_df).select(
        "id_registro", "status", "p1", col("prediction").cast("int")
    )
    assert_same_rows(
        rescored_df, model.score(cohort).select(rescored_df.columns).collect()
    )
