"""Jobs that monitor the deployed risk model and compare risk-adjusted admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from wardcast.models import monitoring
from wardcast.models.training import TrainingConfig, train_on_rows
from wardcast.operators.cohort import select_cohort
from wardcast.operators.drift import compute_category_drift
from wardcast.operators.tallies import as_tally
from wardcast.schema import (
    AGE,
    MUNICIPALITY,
    SECTOR,
    STATE,
    SUBJECT_SCHEMA,
    VISIT_DATE,
    enforce_schema,
)
from wardcast.sinks.report import Report, write_report
from wardcast.spec import HOSPITALISATION, StudySpec

COMPARED_LEVELS = {
    "state": ["entidad"],
    "municipality": ["entidad", "municipio"],
    "sector": [SECTOR],
}
AGE_BAND_YEARS = 10


def backtest(
    cases: DataFrame, output: str, spec: StudySpec = HOSPITALISATION
) -> Report:
    """Backtest the model by month of first visit, training on earlier data, and write the results to ``months``."""
    return write_report(
        {
            "months": monitoring.run_monthly_backtest(
                select_cohort(cases, spec), VISIT_DATE, spec
            )
        },
        output,
    )


def compare_admissions(
    cases: DataFrame, output: str, spec: StudySpec = HOSPITALISATION
) -> Report:
    """Write observed and expected ``admissions`` for each state, municipality and sector.

    The model has no class weights, so that expected and observed admissions agree for the whole country.
    """
    cohort = select_cohort(cases, spec)
    model = train_on_rows(
        cohort, TrainingConfig(spec, weighted=False, scaled=False)
    ).model
    tally_df = as_tally(cohort, spec).withColumns(
        {"entidad": col(STATE), "municipio": col(MUNICIPALITY)}
    )
    return write_report(
        {
            "admissions": monitoring.compute_observed_expected_ratios(
                tally_df, model, COMPARED_LEVELS
            )
        },
        output,
    )


def subject_drift(cases: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute subject drift from the cohort per request date and covariate. Ages are binned by decade."""
    age_band = floor(col(AGE) / AGE_BAND_YEARS)
    requests_df = enforce_schema(subjects, SUBJECT_SCHEMA).withColumns(
        {AGE: age_band, "fecha": col("requested_at").cast("date")}
    )
    return compute_category_drift(
        select_cohort(cases).withColumn(AGE, age_band),
        requests_df,
        HOSPITALISATION.covariates,
        "fecha",
    )
