"""Holdout experiments: fit several training configs on one train/test split and build evaluation reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardcast.models.evaluation import (
    MODEL_AND_SIDE,
    build_coefficient_table,
    compute_operating_points,
    compute_model_metrics,
)
from wardcast.models.patterns import filter_by_split
from wardcast.models.training import TrainingConfig, train
from wardcast.operators import confusion, curves
from wardcast.operators.sampling import TEST, TRAIN
from wardcast.runtime import map_concurrently, materialise, create_small_df

_CONFUSION_SCHEMA = "tp bigint, fn bigint, fp bigint, tn bigint"


class Experiment:
    """Fits one model per named config on the training split and evaluates it on both splits."""

    def __init__(
        self, patterns: DataFrame, configs: Mapping[str, TrainingConfig]
    ) -> None:
        self._spark = patterns.sparkSession
        fits = map_concurrently(
            self._spark, lambda config: train(patterns, config), configs.values()
        )
        self.fits = dict(zip(configs, fits, strict=True))
        self.models = {name: fit.model for name, fit in self.fits.items()}
        self.points = materialise(compute_operating_points(patterns, self.models))
        self.measures = compute_model_metrics(self.points)

    def tables(self) -> dict[str, DataFrame]:
        """Return the evaluation report tables. Each has a ``model`` column; curves use the training split."""
        rows = [
            (name, split, *self.measures[name, split].cells)
            for name in self.models
            for split in (TRAIN, TEST)
        ]
        confusion_counts = create_small_df(
            self._spark, rows, f"model string, side string, {_CONFUSION_SCHEMA}"
        )
        counts_by_weighting = confusion.add_weighted_counts(
            confusion_counts, MODEL_AND_SIDE
        )
        training_points = filter_by_split(self.points, TRAIN)
        return {
            "models": self.overview(),
            "coefficients": build_coefficient_table(self._spark, self.models),
            "confusion": confusion.build_confusion_matrix(
                confusion_counts, MODEL_AND_SIDE
            ),
            "metrics_by_label": confusion.compute_label_metrics(
                counts_by_weighting, (*MODEL_AND_SIDE, "weighted")
            ),
            "roc": curves.roc_curve(training_points, ["model"]),
            "precision_recall": curves.precision_recall_curve(
                training_points, ["model"]
            ),
        }

    def overview(self) -> DataFrame:
        """Return one row per model with fit diagnostics and the row count, accuracy and AUROC of each split."""
        rows = []
        for name, fit in self.fits.items():
            train_metrics = self.measures[name, TRAIN]
            test_metrics = self.measures[name, TEST]
            fit_stats = (
                len(fit.model.coefficients),
                fit.balancing_ratio,
                fit.iterations,
                fit.converged,
            )
            row_counts = (
                train_metrics.n + test_metrics.n,
                train_metrics.n,
                test_metrics.n,
            )
            rows.append(
                (
                    name,
                    *fit_stats,
                    *row_counts,
                    train_metrics.accuracy,
                    test_metrics.accuracy,
                    train_metrics.auroc,
                    test_metrics.auroc,
                )
            )
        schema = (
            "model string, n_features int, balancing_ratio double, iterations int, converged boolean,"
            " n_rows bigint, n_train bigint, n_test bigint,"
            " accuracy_train double, accuracy_test double, auroc_train double, auroc_test double"
        )
        return create_small_df(self._spark, rows, schema)

    def by_label(self, model_name: str) -> DataFrame:
        """Return one row per observed label with the model's training metrics and test prediction counts."""
        train_metrics = self.measures[model_name, TRAIN]
        test_metrics = self.measures[model_name, TEST]
        rows = []
        for label in (0, 1):
            n_train = sum(train_metrics.predictions(label))
            test_counts = test_metrics.predictions(label)
            if n_rows := n_train + sum(test_counts):
                class_weight = (
                    (train_metrics.n - n_train) / train_metrics.n
                    if train_metrics.n
                    else None
                )
                # Swap positives and negatives when label 0 is the target.
                confusion_counts = (
                    train_metrics.cells if label else train_metrics.cells[::-1]
                )
                rows.append(
                    (
                        label,
                        n_rows,
                        n_train,
                        class_weight,
                        *confusion_counts,
                        *test_counts,
                        train_metrics.auroc,
                        test_metrics.auroc,
                    )
                )
        schema = (
            f"label int, n_rows bigint, n_train bigint, class_weight double, {_CONFUSION_SCHEMA},"
            " test_pred_0 bigint, test_pred_1 bigint, auroc_train double, auroc_test double"
        )
        return create_small_df(self._spark, rows, schema).select(
            *("label", "n_rows", "n_train", "class_weight"),
            *confusion.target_metrics(),
            *("test_pred_0", "test_pred_1", "auroc_train", "auroc_test"),
        )
