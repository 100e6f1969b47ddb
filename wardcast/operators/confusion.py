"""Confusion matrices and classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from wardcast.functions import sql
from wardcast.schema import OUTCOME

DEFAULT_THRESHOLD = 0.5


def is_usable_score() -> Column:
    """Return whether the outcome is non-null and the score is a probability, not NaN or a sentinel value."""
    return (
        col(OUTCOME).isNotNull()
        & col("score").isNotNull()
        & col("score").between(0.0, 1.0)
    )


def prediction(score: Column, cut_off: float = DEFAULT_THRESHOLD) -> Column:
    return (score > cut_off).cast("int")


def cells(
    score_column: str = "score", cut_off: float = DEFAULT_THRESHOLD
) -> list[Column]:
    """Return ``tp``, ``fn``, ``fp`` and ``tn`` aggregates for a tally. Scores above ``cut_off`` predict 1."""
    predicted_positive = f"{sql.name(score_column)} > {sql.number(cut_off)}"
    return [
        expr(f"sum(if({predicted_positive}, events, 0)) AS tp"),
        expr(f"sum(if({predicted_positive}, 0, events)) AS fn"),
        expr(f"sum(if({predicted_positive}, n - events, 0)) AS fp"),
        expr(f"sum(if({predicted_positive}, 0, n - events)) AS tn"),
    ]


def compute_confusion_counts(
    tally_df: DataFrame, by: Sequence[str], cut_off: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion counts per group. Also supports streaming DataFrames."""
    return tally_df.groupBy(*by).agg(*cells(cut_off=cut_off))


def accuracy() -> Column:
    return expr("try_divide(tp + tn, tp + fn + fp + tn) AS accuracy")


def build_confusion_matrix(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reshape the counts into actual ``label`` by predicted class: two rows per group, with 0 for empty cells."""
    return counts_df.select(
        *by, expr("stack(2, 0, tn, fp, 1, fn, tp) AS (label, pred_0, pred_1)")
    )


def add_weighted_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return two rows per group: the raw counts, and the counts ``weighted`` by the opposite label's share."""
    with_weights_df = counts_df.selectExpr(
        "*",
        "try_divide(fp + tn, tp + fn + fp + tn) AS event_weight",
        "try_divide(tp + fn, tp + fn + fp + tn) AS other_weight",
        "explode(array(false, true)) AS weighted",
    )
    weights = {
        "tp": "event_weight",
        "fn": "event_weight",
        "fp": "other_weight",
        "tn": "other_weight",
    }
    weighted_counts = [
        expr(f"{cell} * if(weighted, {weight}, 1) AS {cell}")
        for cell, weight in weights.items()
    ]
    return with_weights_df.select(*by, "weighted", *weighted_counts)


def compute_label_metrics(
    counts_df: DataFrame, by: Sequence[str], beta: float = 1.0
) -> DataFrame:
    """Compute :func:`target_metrics` and accuracy, treating each label in turn as the positive class."""
    label_df = counts_df.select(
        *by,
        expr(
            "stack(2, 0, tn, fp, fn, tp, 1, tp, fn, fp, tn) AS (label, tp, fn, fp, tn)"
        ),
    )
    return label_df.select(
        *by,
        "label",
        *target_metrics(beta),
        coalesce(accuracy(), lit(0.0)).alias("accuracy"),
    )


def target_metrics(beta: float = 1.0) -> list[Column]:
    """Return precision, recall, F-score and false-positive rate expressions; 0 where a denominator is zero.

    ``beta`` is the weight of recall relative to precision in the F-score.
    """
    beta_sq = sql.number(beta**2)
    ratios = {
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
        "f1" if beta == 1 else "f_beta": (
            f"(1 + {beta_sq}) * tp",
            f"(1 + {beta_sq}) * tp + {beta_sq} * fn + fp",
        ),
        "fpr": ("fp", "fp + tn"),
    }
    return [
        expr(f"coalesce(try_divide({num}, {denom}), 0) AS {name}")
        for name, (num, denom) in ratios.items()
    ]
