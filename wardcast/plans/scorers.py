"""Queries that evaluate external triage scorers against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from wardcast.operators import calibration, confusion, curves
from wardcast.operators.joins import left_join_skewed
from wardcast.operators.tallies import as_tally
from wardcast.plans.inputs import read_cases
from wardcast.runtime import materialise
from wardcast.schema import CASE_ID, STATE
from wardcast.sources.tables import read_table
from wardcast.spec import HOSPITALISATION

SCORER = ["scorer"]


def _read_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores that can be evaluated as a labelled tally. Duplicate rows are all counted."""
    usable_df = read_table(spark, data_dir, "triage_scores").filter(
        confusion.is_usable_score()
    )
    return as_tally(usable_df).select("*", HOSPITALISATION.label())


def _read_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_threshold_counts(_read_usable_scores(spark, data_dir), SCORER)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's exact ROC curve, with one point per distinct score."""
    return curves.roc_curve(_read_threshold_counts(spark, data_dir), SCORER)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's exact precision-recall curve."""
    return curves.precision_recall_curve(
        _read_threshold_counts(spark, data_dir), SCORER
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises each scorer's F1 score for hospitalisation."""
    return curves.find_best_f1_threshold(
        _read_threshold_counts(spark, data_dir), SCORER
    )


def auroc_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's exact AUROC and the number of rows that could not be evaluated."""
    is_usable = confusion.is_usable_score()
    label = HOSPITALISATION.label()
    counts = materialise(
        read_table(spark, data_dir, "triage_scores")
        .groupBy(SCORER)
        .agg(
            count_if(is_usable & (label == 1)).alias("n_pos"),
            count_if(is_usable & (label == 0)).alias("n_neg"),
            count_if(~is_usable).alias("n_unusable"),
        )
    )
    scores, (max_group_size,) = (
        _read_usable_scores(spark, data_dir),
        counts.agg(F.max(counts.n_pos + counts.n_neg)).first(),
    )
    points = curves.compute_threshold_counts(
        scores, SCORER, curves.estimate_band_edges(scores, max_group_size or 0)
    )
    auroc_df = points.groupBy(SCORER).agg(curves.area_under_roc())
    return counts.join(auroc_df, SCORER, "left")


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's confusion matrix, predicting hospitalisation for scores above 0.5."""
    return confusion.build_confusion_matrix(
        confusion.compute_confusion_counts(
            _read_usable_scores(spark, data_dir), SCORER
        ),
        SCORER,
    )


def metrics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's accuracy and per-label metrics, with and without class weights."""
    confusion_counts = confusion.compute_confusion_counts(
        _read_usable_scores(spark, data_dir), SCORER
    )
    return confusion.compute_label_metrics(
        confusion.add_weighted_counts(confusion_counts, SCORER), [*SCORER, "weighted"]
    )


def calibration_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's calibration curve: mean score versus observed rate in ten score bands."""
    return calibration.compute_calibration_curve(
        _read_usable_scores(spark, data_dir), SCORER
    )


def evaluation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's accuracy and AUROC per state of residence, to show where it underperforms."""
    scores = _read_usable_scores(spark, data_dir)
    group_cols = [*SCORER, "entidad"]
    states = read_cases(spark, data_dir).select(CASE_ID, col(STATE).alias("entidad"))
    points = curves.compute_threshold_counts(
        left_join_skewed(scores, states, CASE_ID),
        group_cols,
        curves.estimate_band_edges(scores),
    )
    metrics_df = points.groupBy(group_cols).agg(
        *confusion.cells("threshold"), curves.area_under_roc()
    )
    label_counts = expr("tp + fn AS n_pos"), expr("fp + tn AS n_neg")
    return metrics_df.select(*group_cols, *label_counts, confusion.accuracy(), "auroc")


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's ROC curve, downsampled to 100 points for plotting."""
    return curves.downsampled_roc_curve(_read_usable_scores(spark, data_dir), SCORER)


def approx_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's AUROC to within 0.001 in a single scan, without sorting the scores."""
    return curves.estimate_auroc(_read_usable_scores(spark, data_dir), SCORER)
