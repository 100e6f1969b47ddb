"""Commands that publish the risk model and apply it."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from wardcast.cli.common import (
    ALPHA_OPTION,
    CASE_OPTIONS,
    FORMULA,
    MULTILINE_OPTION,
    OUTPUT_OPTION,
    STORE_OPTION,
    VERSION_OPTION,
    command,
    option,
    read_study,
)
from wardcast.jobs import scoring
from wardcast.jobs.portable import train_portable_classifier
from wardcast.models.selection import ANOVA, CHI_SQUARE
from wardcast.models.store import ModelStore
from wardcast.models.training import TrainingConfig
from wardcast.schema import CASE_ID, HOSPITALISED, RESULT
from wardcast.sinks.report import write_report
from wardcast.sources.csv_files import read_typed_records
from wardcast.spec import StudySpec, formula_columns


@command(
    *CASE_OPTIONS,
    STORE_OPTION,
    FORMULA,
    ALPHA_OPTION,
    option(
        "--numeric-test",
        "how --alpha tests age",
        choices=(CHI_SQUARE, ANOVA),
        default=CHI_SQUARE,
    ),
    option(
        "--calibrated",
        "correct the probabilities for the class weights",
        action="store_true",
        default=False,
    ),
)
def publish_model(spark: SparkSession, args: Namespace) -> None:
    """Fit the risk model on the whole cohort and save it as a new version."""
    cases, spec = read_study(spark, args, RESULT)
    config = TrainingConfig(spec, alpha=args.alpha, numeric_test=args.numeric_test)
    version = scoring.publish_model(
        cases, ModelStore(spark, args.store), config, args.calibrated
    )
    print(f"saved version {version}")


@command(
    option("--subjects", "the subjects, as Parquet"),
    STORE_OPTION,
    VERSION_OPTION,
    OUTPUT_OPTION,
)
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict each subject's probability of hospitalisation with a saved model."""
    scores = scoring.score_subjects(
        spark.read.parquet(args.subjects), ModelStore(spark, args.store), args.version
    )
    return (
        write_report({"scores": scores}, args.output)["scores"]
        .groupBy("status")
        .count()
    )


@command(STORE_OPTION, VERSION_OPTION, OUTPUT_OPTION)
def export_model(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model in Spark ML format, which requires only Spark to load."""
    scoring.export_model(
        spark, ModelStore(spark, args.store), args.output, args.version
    )


@command(
    option("--input", "the CSV: a file, folder or object-store address"),
    MULTILINE_OPTION,
    FORMULA,
    OUTPUT_OPTION,
)
def train_classifier(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a Spark ML classifier from case CSV, saving the model, its scores and every record's status."""
    records = read_typed_records(
        spark, args.input, [CASE_ID, *formula_columns(args.formula)], args.multiline
    )
    spec = StudySpec.from_formula(args.formula, records.schema, HOSPITALISED)
    return train_portable_classifier(records, CASE_ID, args.output, spec)["lines"]


COMMANDS = (publish_model, score, export_model, train_classifier)
