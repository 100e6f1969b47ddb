"""Jobs for publishing risk models and scoring subjects using only the published models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardcast.models import sparkml
from wardcast.models.patterns import count_patterns
from wardcast.models.store import ModelStore
from wardcast.models.training import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    train,
    train_on_rows,
)
from wardcast.operators import versions
from wardcast.operators.cohort import select_cohort
from wardcast.operators.joins import first_per_key
from wardcast.runtime import map_concurrently
from wardcast.schema import CASE_ID, SUBJECT_SCHEMA, UPDATE_ID, enforce_schema
from wardcast.spec import HOSPITALISATION


def publish_model(
    cases: DataFrame,
    store: ModelStore,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    calibrated: bool = False,
) -> int:
    """Train a model on the full cohort and save it as the next version in the store.

    Class weights inflate the predicted probabilities; set ``calibrated`` to correct for this.
    """
    fit = train_on_rows(select_cohort(cases, config.spec), config)
    return store.save(fit.calibrated_model if calibrated else fit.model)


def export_model(
    spark: SparkSession, store: ModelStore, output_dir: str, version: int | None = None
) -> None:
    """Export a saved model to a new directory in Spark ML format, readable by ``PipelineModel.load``."""
    sparkml.classifier(spark, store.load(version)).save(output_dir)


def publish_before_and_after(
    cases: DataFrame, updates: DataFrame, store: ModelStore
) -> dict[str, int]:
    """Publish one model trained before applying the updates and one after, deduplicating by case.

    The two training sets share most of their cases, so patterns for both are counted in a single pass.
    """
    updated_ids = updates.select(CASE_ID, lit(True).alias("revised")).distinct()
    original_cases = first_per_key(select_cohort(cases), [CASE_ID]).join(
        updated_ids.hint("merge"), CASE_ID, "left"
    )
    combined_cases = original_cases.unionByName(
        select_cohort(versions.newest_versions(updates)), allowMissingColumns=True
    )
    subset_filters = {
        "before": col(UPDATE_ID).isNull(),
        "after": col("revised").isNull(),
    }
    patterns = count_patterns(combined_cases, HOSPITALISATION, subset_filters)
    fits = map_concurrently(
        cases.sparkSession, lambda subset: train(patterns, side=subset), subset_filters
    )
    return {
        subset: store.save(fit.model)
        for subset, fit in zip(subset_filters, fits, strict=True)
    }


def score_subjects(
    subjects: DataFrame, store: ModelStore, version: int | None = None
) -> DataFrame:
    """Return each subject's status, hospitalisation probability and prediction. Requires no training data."""
    scored = store.load(version).score(enforce_schema(subjects, SUBJECT_SCHEMA))
    return scored.select("subject_id", "status", "p1", "prediction")


def compare_versions(
    subjects: DataFrame, store: ModelStore, named_versions: Mapping[str, int]
) -> DataFrame:
    """Score subjects with several saved model versions, returning a ``p1_<name>`` probability column for each."""
    probability_cols = [
        store.load(version).probability().alias(f"p1_{name}")
        for name, version in named_versions.items()
    ]
    return enforce_schema(subjects, SUBJECT_SCHEMA).select(
        "subject_id", *probability_cols
    )
