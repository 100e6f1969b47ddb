"""Jobs that fit hospitalisation models on a random 70/30 split and write their evaluation."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, row_number, size

from wardcast.functions.arithmetic import logistic
from wardcast.models.experiment import Experiment
from wardcast.models.inference import BinomialModel
from wardcast.models.patterns import (
    USED,
    count_by_row_status,
    count_holdout_patterns,
    summarise_input_counts,
    filter_by_split,
    get_row_status_conditions,
    split_patterns,
)
from wardcast.models.risk import score_with_models
from wardcast.models.training import TrainingConfig
from wardcast.models.validation import FOLDS, Holdout, cross_validate
from wardcast.operators.association import SIGNIFICANCE_LEVEL
from wardcast.operators.cohort import positives, select_cohort
from wardcast.operators.confusion import prediction
from wardcast.operators.sampling import DEFAULT_SEED, TEST, TRAIN, with_seeded_split
from wardcast.operators.tallies import as_tally, aggregate_tally
from wardcast.runtime import ScratchTable, create_small_df
from wardcast.schema import CASE_COLUMNS, CASE_ID, HOSPITALISED, PNEUMONIA
from wardcast.sinks.report import Report, write_report
from wardcast.sources import case_csv, csv_files
from wardcast.spec import (
    HOSPITALISATION,
    HOSPITALISATION_FORMULA,
    StudySpec,
    formula_columns,
)

MODEL_ROWS_VIEW = "model_rows"
BASELINE_FEATURE_LIMIT = 50

TRIALS = {
    "base": HOSPITALISATION,
    "plus_neumonia": HOSPITALISATION.with_categorical(PNEUMONIA),
    "without_embarazo": HOSPITALISATION.without("embarazo"),
    "reduced": HOSPITALISATION.without(
        "embarazo", "otra_complicacion", "tabaquismo", "obesidad", "asma"
    ),
}

# Pneumonia is a consequence of the illness. It is a strong predictor, but is not known at prediction time.
LEAKAGE_FEATURES = (PNEUMONIA,)


def _random_holdout(df: DataFrame, spec: StudySpec, seed: int) -> DataFrame:
    return split_patterns(
        aggregate_tally(as_tally(df, spec), *spec.covariates), spec, seed
    )


def train_and_report(
    cases: DataFrame,
    output: str,
    spec: StudySpec = HOSPITALISATION,
    alpha: float | None = None,
    seed: int = DEFAULT_SEED,
    is_rejected: Column | None = None,
) -> Report:
    """Fit and evaluate the class-weighted model using all complete cases, regardless of test result.

    With ``alpha``, features are first selected by chi-square tests. The complete rows are registered as
    the temp view ``model_rows``. The table ``summary`` holds the main metrics per label, and ``input`` counts
    the rows excluded for containing a null or matching ``is_rejected``.
    """
    status_conditions = get_row_status_conditions(spec, is_rejected)
    cases.filter(status_conditions[USED]).select(*spec.columns).createOrReplaceTempView(
        MODEL_ROWS_VIEW
    )
    counts = count_by_row_status(cases, spec, status_conditions)
    patterns = split_patterns(filter_by_split(counts, USED), spec, seed)
    experiment = Experiment(
        patterns,
        {"weighted": TrainingConfig(spec, alpha=alpha, prepare_on_all_rows=True)},
    )
    summary = experiment.by_label("weighted")
    if alpha is not None:
        selected_features = [
            feature.name for feature in experiment.models["weighted"].encoding.features
        ]
        summary = summary.withColumn(
            "selected", lit(selected_features).cast("array<string>")
        )
    return write_report(
        {
            "summary": summary,
            "input": summarise_input_counts(counts),
            **experiment.tables(),
        },
        output,
    )


def run_baseline_trial(
    cases: DataFrame,
    output: str,
    spec: StudySpec = HOSPITALISATION,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Fit an unweighted, unscaled baseline on positive cases, fitting the encoding on training rows only."""
    patterns = _random_holdout(select_cohort(cases, spec), spec, seed)
    config = TrainingConfig(
        spec, weighted=False, scaled=False, max_features=BASELINE_FEATURE_LIMIT
    )
    experiment = Experiment(patterns, {"baseline": config})
    summary = experiment.by_label("baseline").drop("class_weight")
    return write_report({"summary": summary, **experiment.tables()}, output)


def compare_selection(
    cases: DataFrame,
    output: str,
    spec: StudySpec = HOSPITALISATION,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Fit the weighted model on positive cases with and without chi-square selection, on the same split."""
    cohort = select_cohort(cases, spec).select(CASE_ID, *spec.columns)
    with materialize_split(cohort, seed) as split:
        return compare_selection_on(split, output, spec)


def materialize_split(cases: DataFrame, seed: int = DEFAULT_SEED) -> ScratchTable:
    """Assign a random train/test ``side``, reproducible on any cluster, and persist it to avoid recomputation."""
    return ScratchTable(with_seeded_split(cases, seed))


def compare_selection_on(
    split: DataFrame, output: str, spec: StudySpec = HOSPITALISATION
) -> Report:
    """Compare feature selection on a split from :func:`materialize_split`, writing test set ``predictions``."""
    configs = {
        "all_features": TrainingConfig(spec, prepare_on_all_rows=True),
        "chisq": TrainingConfig(
            spec, alpha=SIGNIFICANCE_LEVEL, prepare_on_all_rows=True
        ),
    }
    experiment = Experiment(
        count_holdout_patterns(split, spec, col("side") == TRAIN), configs
    )
    p1 = logistic(col("score"))
    predictions = score_with_models(
        filter_by_split(split, TEST), experiment.models
    ).select(
        CASE_ID,
        spec.label(),
        "model",
        p1.alias("p1"),
        prediction(p1).alias("prediction"),
    )
    return write_report({"predictions": predictions, **experiment.tables()}, output)


def run_trials(
    cases: DataFrame,
    output: str,
    trials: Mapping[str, StudySpec] = TRIALS,
    disallowed_covariates: Collection[str] = LEAKAGE_FEATURES,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Evaluate several covariate sets on positive cases, and flag the ``winner`` in the table ``trials``.

    The winner has the highest test AUROC among trials with no disallowed covariates; ``barred_for``
    lists the covariates that disqualify a trial. All trials share one scan and one split; each drops only
    the rows with a null in its own covariates.
    """
    union_spec = StudySpec.union(trials.values())
    patterns = _random_holdout(
        positives(cases).dropna(subset=[union_spec.outcome]), union_spec, seed
    )
    configs = {
        name: TrainingConfig(spec, alpha=SIGNIFICANCE_LEVEL, prepare_on_all_rows=True)
        for name, spec in trials.items()
    }
    tables = Experiment(patterns, configs).tables()

    disallowed_df = create_small_df(
        cases.sparkSession,
        [
            (
                name,
                [
                    column
                    for column in spec.covariates
                    if column in disallowed_covariates
                ],
            )
            for name, spec in trials.items()
        ],
        "model string, barred_for array<string>",
    )
    rank_window = Window.orderBy(
        desc("eligible"), desc_nulls_last("auroc_test"), "trial"
    )
    trial_results = (
        tables.pop("models")
        .join(disallowed_df, "model")
        .withColumnRenamed("model", "trial")
        .withColumn("eligible", size("barred_for") == 0)
        .withColumn("winner", col("eligible") & (row_number().over(rank_window) == 1))
    )
    return write_report({"trials": trial_results, **tables}, output)


def report_inference(
    cases: DataFrame,
    output: str,
    formula: str = HOSPITALISATION_FORMULA,
    event: str = HOSPITALISED,
) -> Report:
    """Cross-check the risk model on all cases, reporting significance in ``terms`` and goodness of fit in ``fit``."""
    model = BinomialModel(cases, formula, event)
    return write_report({"terms": model.terms(), "fit": model.summary()}, output)


def report_inference_on_csv(
    spark: SparkSession,
    location: str,
    output: str,
    formula: str = HOSPITALISATION_FORMULA,
    event: str = HOSPITALISED,
    multiline: bool = False,
) -> Report:
    """Write the inference report from CSV files, whose extra columns may also be used as covariates.

    ``column_types`` lists the extra columns' inferred types, and ``input`` counts rejected and dropped records.
    """
    model_columns = formula_columns(formula)
    unused_columns = [
        column for column in ("file", *CASE_COLUMNS) if column not in model_columns
    ]
    records = csv_files.read_typed_records(
        spark, location, model_columns, multiline, unused_columns
    )
    model = BinomialModel(records, formula, event, case_csv.is_rejected())
    inferred_types = [
        (name, dtype)
        for name, dtype in records.dtypes
        if name in csv_files.get_extra_columns(records)
    ]
    tables = {
        "terms": model.terms(),
        "fit": model.summary(),
        "input": summarise_input_counts(model.patterns),
        "column_types": create_small_df(
            spark, inferred_types, "column_name string, inferred_type string"
        ),
    }
    return write_report(tables, output)


def validate_model(
    cases: DataFrame,
    output: str,
    spec: StudySpec = HOSPITALISATION,
    num_folds: int = FOLDS,
) -> Report:
    """Validate the weighted model on held-out positive cases before it is published.

    The report covers the effect of class weighting, covariate ablation, probability calibration,
    and variation across cross-validation folds.
    """
    cohort = select_cohort(cases, spec)
    holdout = Holdout(cohort, spec)
    tables = {
        "weighting_effect": holdout.weighting_effect(),
        "ablation": holdout.ablation(),
        "calibration": holdout.calibration(),
        "folds": cross_validate(cohort, TrainingConfig(spec), num_folds),
    }
    return write_report(tables, output)
