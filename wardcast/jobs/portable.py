"""Train a standard Spark ML classifier from raw case CSV, tracking the status of every line."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from wardcast import files
from wardcast.models import sparkml
from wardcast.models.risk import INCOMPLETE, UNSEEN
from wardcast.models.training import TrainingConfig, train_on_rows
from wardcast.operators.cohort import is_complete
from wardcast.operators.sampling import TEST, TRAIN, is_training_by_key
from wardcast.runtime import materialise, create_small_df
from wardcast.schema import CASE_ID
from wardcast.sinks.report import Report, write_report
from wardcast.sources.case_csv import ACCEPTED
from wardcast.spec import HOSPITALISATION, StudySpec


def train_portable_classifier(
    validated_df: DataFrame, key: str, output: str, spec: StudySpec = HOSPITALISATION
) -> Report:
    """Fit the weighted model on 70% of the case IDs, save it as ``output/classifier``, then reload it and score.

    ``scores`` has a row per input line, with its ``key`` and its ``status``: skipped, rejected, incomplete,
    train, unseen (a value not seen in training) or test. Only train and test rows have the vectors
    ``rawPrediction`` and ``probability``. ``lines`` counts each status, ``coefficients`` are read from the
    saved model, and ``evaluation`` holds the test AUROC from Spark ML's evaluator.
    """
    spark = validated_df.sparkSession
    location = files.join(output, "classifier")
    is_usable = (col("status") == ACCEPTED) & is_complete(spec.columns)
    row_status = (
        when(col("status") != ACCEPTED, col("status"))
        .when(~is_usable, INCOMPLETE)
        .when(is_training_by_key(CASE_ID), TRAIN)
        .otherwise(TEST)
    )
    usable_values = (
        when(is_usable, col(column)).alias(column) for column in spec.columns
    )
    lines = materialise(
        validated_df.select(key, row_status.alias("fate"), *usable_values)
    )

    model = train_on_rows(
        lines.filter(col("fate") == TRAIN), TrainingConfig(spec)
    ).model
    sparkml.classifier(spark, model).save(location)
    saved_model = PipelineModel.load(location)
    scores = saved_model.transform(lines).select(
        key,
        when(col("status") == UNSEEN, UNSEEN).otherwise(col("fate")).alias("status"),
        when(col(spec.outcome).isNotNull(), spec.label()).alias("label"),
        *("rawPrediction", "probability", "prediction"),
    )
    report = write_report({"scores": scores}, output)

    test_scores = report["scores"].filter(col("status") == TEST)
    has_both_labels = test_scores.select("label").distinct().count() == 2
    auroc = (
        BinaryClassificationEvaluator(numBins=0).evaluate(test_scores)
        if has_both_labels
        else None
    )
    tables = {
        "lines": report["scores"].groupBy("status").agg(count("*").alias("n")),
        "coefficients": create_small_df(
            spark,
            sparkml.get_coefficients(saved_model),
            "term string, coefficient double",
        ),
        "evaluation": create_small_df(spark, [(auroc,)], "auroc_test double"),
    }
    return report | write_report(tables, output)
