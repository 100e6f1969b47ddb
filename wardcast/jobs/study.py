"""End-to-end study job: profile positive cases, chart time series by state and compare models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardcast import files
from wardcast.jobs.exploration import (
    chart_state_series,
    register_cohort_view,
    profile_cohort,
)
from wardcast.jobs.modelling import compare_selection_on, materialize_split
from wardcast.operators.cohort import positives, select_cohort
from wardcast.operators.sampling import DEFAULT_SEED
from wardcast.runtime import map_concurrently
from wardcast.schema import (
    CASE_ID,
    DEATH_DATE,
    MODEL_COLUMNS,
    RESULT,
    STATE,
    SYMPTOM_DATE,
)
from wardcast.sinks.report import Report, write_report

STUDY_COLUMNS = (RESULT, *MODEL_COLUMNS, STATE, SYMPTOM_DATE, DEATH_DATE)

_MODEL_MEASURES = ("n_features", "auroc_train", "auroc_test", "accuracy_test")


def run_study(cases: DataFrame, output_dir: str, seed: int = DEFAULT_SEED) -> Report:
    """Run all stages, each writing to its own subdirectory, and summarise the key metrics in ``findings``.

    Each row holds one ``measure`` for one ``subject`` (a class, condition, state or model) within a
    ``topic``. The input is scanned once; all stages reuse the materialised positive cases.
    """
    with materialize_split(
        positives(cases).select(CASE_ID, *STUDY_COLUMNS), seed
    ) as positive_cases:
        stages = [
            partial(profile_cohort, positive_cases, files.join(output_dir, "profile")),
            partial(
                chart_state_series, positive_cases, files.join(output_dir, "series")
            ),
            partial(
                compare_selection_on,
                select_cohort(positive_cases),
                files.join(output_dir, "models"),
            ),
        ]
        profile, series, models = map_concurrently(
            cases.sparkSession, lambda stage: stage(), stages
        )
    register_cohort_view(cases)
    state_totals = (
        series["series"]
        .groupBy("entidad")
        .pivot("series", ["cases", "deaths"])
        .sum("n")
    )
    findings = [
        _unpivot_findings(
            "cleaning",
            profile["null_removal"],
            lit("positives"),
            ["n_removed", "n_cohort"],
        ),
        _unpivot_findings(
            "classes", profile["class_balance"], col("tipo_paciente"), ["n", "share"]
        ),
        _unpivot_findings(
            "ages",
            profile["age_box_plots"],
            col("patient_group"),
            ["mean_edad", "median", "n_outliers"],
        ),
        _unpivot_findings(
            "conditions", profile["condition_rates"], col("flag"), ["rate", "rate_rank"]
        ),
        _unpivot_findings(
            "states", state_totals.fillna(0), col("entidad"), ["cases", "deaths"]
        ),
        _unpivot_findings("models", models["models"], col("model"), _MODEL_MEASURES),
    ]
    return write_report(
        {"findings": reduce(DataFrame.unionByName, findings)}, output_dir
    )


def _unpivot_findings(
    topic: str, df: DataFrame, subject: Column, measures: Sequence[str]
) -> DataFrame:
    measure_cols = [col(measure).cast("double") for measure in measures]
    wide_df = df.select(
        lit(topic).alias("topic"), subject.alias("subject"), *measure_cols
    )
    return wide_df.unpivot(["topic", "subject"], list(measures), "measure", "value")
