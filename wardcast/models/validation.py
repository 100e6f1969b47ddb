"""Holdout validation and cross-validation of the risk model. Splits are keyed by case ID, so they are reproducible."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.functions.arithmetic import logistic
from wardcast.models.encoding import Encoding
from wardcast.models.evaluation import (
    ModelMetrics,
    compute_operating_points,
    compute_model_metrics,
)
from wardcast.models.fitting import fit_logistic
from wardcast.models.patterns import (
    count_patterns,
    count_holdout_patterns,
    filter_by_split,
)
from wardcast.models.risk import RiskModel, score_with_models
from wardcast.models.training import DEFAULT_TRAINING_CONFIG, TrainingConfig, train
from wardcast.operators.calibration import compute_calibration_curve
from wardcast.operators.sampling import (
    TEST,
    TRAIN,
    assign_fold_by_key,
    is_training_by_key,
    with_split,
)
from wardcast.runtime import map_concurrently, create_small_df
from wardcast.schema import CASE_ID
from wardcast.spec import HOSPITALISATION, StudySpec

FOLDS = 5


class Holdout:
    """Model diagnostics on a single 70/30 train/test split of a cohort.

    All models share the training rows and their encoding, and are evaluated on the same test rows: those
    whose values were all seen in training.
    """

    def __init__(
        self, cohort: DataFrame, spec: StudySpec = HOSPITALISATION, key: str = CASE_ID
    ) -> None:
        patterns_df = count_holdout_patterns(cohort, spec, is_training_by_key(key))
        self._spark = cohort.sparkSession
        self._training = filter_by_split(patterns_df, TRAIN)
        self._encoding = Encoding.learn(self._training, spec, scaled=True)
        self._test = filter_by_split(patterns_df, TEST).filter(
            self._encoding.is_known()
        )

    def weighting_effect(self) -> DataFrame:
        """Compare the model's test metrics with and without class weights."""
        unweighted_model, weighted_model = map_concurrently(
            self._spark,
            lambda weighted: fit_logistic(
                self._training, self._encoding, weighted
            ).model,
            (False, True),
        )
        rows = [
            (
                name == "weighted",
                metrics.n,
                metrics.mean_p1,
                metrics.auroc,
                metrics.accuracy,
                metrics.recall,
            )
            for name, metrics in self._measure(
                {"plain": unweighted_model, "weighted": weighted_model}
            ).items()
        ]
        schema = "weighted boolean, n_test bigint, mean_p1 double, auroc double, accuracy double, recall double"
        return create_small_df(self._spark, rows, schema)

    def ablation(self) -> DataFrame:
        """Refit the weighted model without each covariate in turn and return the test metrics."""
        full_encoding = self._encoding
        encodings = {"none": full_encoding} | {
            column: full_encoding.without(column) for column in full_encoding.columns
        }
        models = map_concurrently(
            self._spark,
            lambda encoding: fit_logistic(self._training, encoding).model,
            encodings.values(),
        )
        metrics_by_model = self._measure(dict(zip(encodings, models, strict=True)))
        rows = [
            (dropped, metrics.n, metrics.auroc, metrics.log_loss)
            for dropped, metrics in metrics_by_model.items()
        ]
        return create_small_df(
            self._spark,
            rows,
            "dropped string, n_test bigint, auroc double, log_loss double",
        )

    def calibration(self) -> DataFrame:
        """Return predicted versus observed risk for the ``weighted`` model and its ``calibrated`` version."""
        fit = fit_logistic(self._training, self._encoding)
        scored_df = score_with_models(
            self._test, {"weighted": fit.model, "calibrated": fit.calibrated_model}
        )
        return compute_calibration_curve(
            scored_df.withColumn("score", logistic(col("score"))), ["model"]
        )

    def _measure(self, models: Mapping[str, RiskModel]) -> dict[str, ModelMetrics]:
        all_metrics = compute_model_metrics(
            compute_operating_points(self._test, models)
        )
        return {name: all_metrics[name, TEST] for name in models}


def cross_validate(
    cohort: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    n_folds: int = FOLDS,
    key: str = CASE_ID,
) -> DataFrame:
    """Return one row of metrics per ``fold``, evaluating a model trained on all the other folds.

    The variation across folds shows how much of a difference between two configurations is due to the
    split alone. The cohort is scanned once, regardless of the number of folds.
    """
    fold = assign_fold_by_key(key, n_folds)
    fold_conditions = {
        str(fold_id): fold == fold_id for fold_id in range(1, n_folds + 1)
    }
    patterns_df = count_patterns(cohort, config.spec, fold_conditions)

    def train_without_fold(held_out_fold: str) -> RiskModel:
        return train(
            with_split(patterns_df, col("side") != held_out_fold), config
        ).model

    models = dict(
        zip(
            fold_conditions,
            map_concurrently(cohort.sparkSession, train_without_fold, fold_conditions),
            strict=True,
        )
    )
    all_metrics = compute_model_metrics(
        compute_operating_points(patterns_df, models).filter("model = side")
    )
    metrics_by_fold = {int(name): all_metrics[name, name] for name in fold_conditions}
    rows = [
        (fold_id, metrics.n, metrics.auroc, metrics.log_loss, metrics.accuracy)
        for fold_id, metrics in metrics_by_fold.items()
    ]
    schema = "fold int, n_test bigint, auroc double, log_loss double, accuracy double"
    return create_small_df(cohort.sparkSession, rows, schema)
