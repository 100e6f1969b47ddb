"""Evaluation of multiple models at once on covariate patterns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr

from wardcast.functions.arithmetic import log_loss, logistic
from wardcast.models.risk import RiskModel, score_with_models
from wardcast.operators import confusion, curves
from wardcast.runtime import create_small_df

MODEL_AND_SIDE = ("model", "side")


class ModelMetrics(NamedTuple):
    """Evaluation metrics for one model on one split. The defaults represent an empty split."""

    tp: int = 0
    fn: int = 0
    fp: int = 0
    tn: int = 0
    mean_p1: float | None = None
    log_loss: float | None = None
    auroc: float | None = None

    @property
    def cells(self) -> tuple[int, int, int, int]:
        return self.tp, self.fn, self.fp, self.tn

    @property
    def n(self) -> int:
        return sum(self.cells)

    @property
    def accuracy(self) -> float | None:
        return (self.tp + self.tn) / self.n if self.n else None

    @property
    def recall(self) -> float | None:
        return self.tp / (self.tp + self.fn) if self.tp + self.fn else None

    def predictions(self, label: int) -> tuple[int, int]:
        """Return the number of cases with this true label that were predicted as 0 and as 1."""
        return (self.fn, self.tp) if label else (self.tn, self.fp)


def build_coefficient_table(
    spark: SparkSession, models: Mapping[str, RiskModel]
) -> DataFrame:
    """Return each model's terms with their coefficients and odds ratios."""
    rows = [(name, *term) for name, model in models.items() for term in model.terms]
    terms = create_small_df(
        spark, rows, "model string, term string, coefficient double"
    )
    return terms.withColumn("odds_ratio", exp("coefficient"))


def compute_operating_points(
    patterns: DataFrame, models: Mapping[str, RiskModel]
) -> DataFrame:
    """Compute per-threshold counts for each model and split.

    Patterns are ranked by log-odds, which remain distinct when probabilities saturate at 0 or 1.
    """
    scored = score_with_models(patterns, models)
    points = curves.compute_threshold_counts(
        scored, MODEL_AND_SIDE, curves.estimate_band_edges(scored, patterns.count())
    )
    return points.withColumns(
        {"log_odds": col("threshold"), "threshold": logistic(col("threshold"))}
    )


def compute_model_metrics(points: DataFrame) -> Mapping[tuple[str, str], ModelMetrics]:
    """Aggregate the output of :func:`compute_operating_points` into metrics for each model and split."""
    metrics = points.groupBy(*MODEL_AND_SIDE).agg(
        *confusion.cells("threshold"),
        expr("sum(n * threshold) / sum(n)"),
        F.sum(log_loss(col("log_odds"))) / F.sum("n"),
        curves.area_under_roc(),
    )
    return defaultdict(
        ModelMetrics,
        {
            (model, split): ModelMetrics(*values)
            for model, split, *values in metrics.collect()
        },
    )
