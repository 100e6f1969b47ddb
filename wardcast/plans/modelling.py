"""Queries that fit, compare, save and apply hospitalisation models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardcast import files
from wardcast.jobs import modelling, scoring, study
from wardcast.jobs.portable import train_portable_classifier
from wardcast.models import evaluation
from wardcast.models.inference import BinomialModel
from wardcast.models.patterns import count_patterns
from wardcast.models.regional import compute_regional_odds_ratios
from wardcast.models.store import ModelStore
from wardcast.models.training import TrainingConfig, train, train_on_rows
from wardcast.models.validation import Holdout, cross_validate
from wardcast.operators.association import SIGNIFICANCE_LEVEL
from wardcast.operators.curves import compute_percent_threshold_curve
from wardcast.operators.sampling import is_training_by_key
from wardcast.plans.inputs import read_cases, read_cohort, read_cohort_tally
from wardcast.runtime import create_scratch_dir
from wardcast.schema import CASE_ID
from wardcast.sources import case_csv
from wardcast.sources.tables import read_table
from wardcast.spec import HOSPITALISATION


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_csv.validate_lines(read_table(spark, data_dir, "case_csv_lines"))


def _train_and_summarise(
    spark: SparkSession, data_dir: str, alpha: float | None
) -> DataFrame:
    records_df = case_csv.records(_read_checked_lines(spark, data_dir))
    output_dir = create_scratch_dir(spark, "report")
    return modelling.train_and_report(
        records_df, output_dir, alpha=alpha, is_rejected=case_csv.is_rejected()
    )["summary"]


def _fit_coefficients(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig
) -> DataFrame:
    model = train_on_rows(read_cohort(spark, data_dir), recipe).model
    return evaluation.build_coefficient_table(spark, {"cohort": model}).drop("model")


def train_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-weighted model from raw case CSV, write its report, and return the per-label summary."""
    return _train_and_summarise(spark, data_dir, alpha=None)


def train_report_chisq_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job with chi-square feature selection; the summary lists the selected features."""
    return _train_and_summarise(spark, data_dir, SIGNIFICANCE_LEVEL)


def portable_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a standard Spark ML classifier and return each CSV line's status and its score from the saved model."""
    report = train_portable_classifier(
        _read_checked_lines(spark, data_dir),
        "line_id",
        create_scratch_dir(spark, "model"),
    )
    p1, raw_score = (
        vector_to_array(col(vector_col))[1]
        for vector_col in ("probability", "rawPrediction")
    )
    is_scored = col("prediction").isNotNull()
    return report["scores"].select(
        *("line_id", "status", "label"),
        when(is_scored, p1).alias("p1"),
        when(is_scored, raw_score).alias("raw_score"),
        col("prediction").cast("int"),
    )


def full_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on the case file and return its key findings."""
    return study.run_study(
        read_cases(spark, data_dir), create_scratch_dir(spark, "study")
    )["findings"]


def chisq_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weighted model's AUROC with and without chi-square feature selection."""
    report = modelling.compare_selection(
        read_cases(spark, data_dir), create_scratch_dir(spark, "comparison")
    )
    return report["models"].select(
        "model", "n_rows", "n_features", "n_train", "auroc_train", "auroc_test"
    )


def model_trials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four covariate sets and flag the best one that excludes pneumonia."""
    report = modelling.run_trials(
        read_cases(spark, data_dir), create_scratch_dir(spark, "trials")
    )
    return report["trials"].select(
        "trial",
        "n_rows",
        "n_features",
        "accuracy_train",
        "auroc_train",
        "auroc_test",
        "eligible",
        "winner",
    )


def unweighted_trial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-set confusion matrix of the baseline model, trained without class weights or scaling."""
    report = modelling.run_baseline_trial(
        read_cases(spark, data_dir), create_scratch_dir(spark, "baseline")
    )
    return report["summary"].drop("precision", "recall", "f1", "fpr")


def glm_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's estimate, standard error and significance for the binomial GLM fitted on all cases."""
    return modelling.report_inference(
        read_cases(spark, data_dir), create_scratch_dir(spark, "inference")
    )["terms"]


def glm_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviances, degrees of freedom and AIC of the binomial GLM fitted on all cases."""
    return (
        BinomialModel(read_cases(spark, data_dir))
        .summary()
        .drop("iterations", "converged")
    )


def weighted_logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients and odds ratios of the class-weighted model on the full cohort, with age scaled to [0, 1]."""
    return _fit_coefficients(spark, data_dir, TrainingConfig())


def unweighted_logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients and odds ratios of the unweighted model, with age in years."""
    return _fit_coefficients(
        spark, data_dir, TrainingConfig(weighted=False, scaled=False)
    )


def chisq_logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients and odds ratios of the weighted model after chi-square feature selection."""
    return _fit_coefficients(spark, data_dir, TrainingConfig(alpha=SIGNIFICANCE_LEVEL))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hold-out case's probability and prediction from a model fitted only on the training split."""
    cohort_df = read_cohort(spark, data_dir)
    is_training = is_training_by_key(CASE_ID)
    model = train_on_rows(cohort_df.filter(is_training)).model
    return model.score(cohort_df.filter(~is_training)).select(
        CASE_ID, HOSPITALISATION.label(), "p1", "prediction"
    )


def model_training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted model's ROC and precision-recall curves on its training cohort."""
    patterns_df = count_patterns(read_cohort(spark, data_dir), HOSPITALISATION)
    return compute_percent_threshold_curve(
        patterns_df.withColumn("score", train(patterns_df).model.probability())
    )


def class_weighting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with and without class weights on the same hold-out set."""
    return Holdout(read_cohort(spark, data_dir)).weighting_effect()


def covariate_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out AUROC and log-loss with each covariate removed in turn to measure its importance."""
    return Holdout(read_cohort(spark, data_dir)).ablation()


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the weighted model overestimates risk on the hold-out set, before and after correction."""
    return Holdout(read_cohort(spark, data_dir)).calibration()


def cross_validated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted model's AUROC, log-loss and accuracy on each of five folds to show variance across splits."""
    return cross_validate(read_cohort(spark, data_dir))


def per_state_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-state odds ratios of the main risk factors to check for regional differences."""
    return compute_regional_odds_ratios(read_cohort_tally(spark, data_dir), "entidad")


def persist_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the risk model, then score every test subject with the saved model."""
    store = ModelStore(spark, create_scratch_dir(spark, "models"))
    scoring.publish_model(read_cases(spark, data_dir), store)
    return scoring.score_subjects(read_table(spark, data_dir, "test_subjects"), store)


def exported_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the risk model in Spark ML format, load it as a downstream consumer would, and score the test subjects."""
    models_dir = create_scratch_dir(spark, "models")
    store = ModelStore(spark, files.join(models_dir, "store"))
    export_path = files.join(models_dir, "exported")
    scoring.export_model(
        spark,
        store,
        export_path,
        scoring.publish_model(read_cases(spark, data_dir), store),
    )
    scored_df = PipelineModel.load(export_path).transform(
        read_table(spark, data_dir, "test_subjects")
    )
    return scored_df.select("subject_id", "status", "p1", col("prediction").cast("int"))


def refit_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's predicted risk before and after retraining on the updated cases."""
    store = ModelStore(spark, create_scratch_dir(spark, "models"))
    updates_df = read_table(spark, data_dir, "case_updates")
    versions = scoring.publish_before_and_after(
        read_cases(spark, data_dir), updates_df, store
    )
    return scoring.compare_versions(
        read_table(spark, data_dir, "test_subjects"), store, versions
    )
