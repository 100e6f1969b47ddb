"""CLI commands for profiling case data and for training and comparing models."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from wardcast.cli.common import (
    ALPHA_OPTION,
    CASE_OPTIONS,
    FORMULA,
    OUTPUT_OPTION,
    command,
    option,
    read_cases,
    read_study,
)
from wardcast.jobs import exploration, modelling, monitoring, study
from wardcast.models.validation import FOLDS
from wardcast.operators.cohort import filter_by_values
from wardcast.operators.sampling import DEFAULT_SEED
from wardcast.operators.series import CASE_AND_DEATH_DATES
from wardcast.plans.catalogue import discover_queries
from wardcast.schema import (
    CASE_ID,
    HOSPITALISED,
    MODEL_COLUMNS,
    MUNICIPALITY,
    RESULT,
    SECTOR,
    STATE,
    VISIT_DATE,
)
from wardcast.sinks.report import write_report
from wardcast.sources import case_csv
from wardcast.spec import StudySpec, formula_columns

SEED_OPTION = option(
    "--seed", "seed of the random 70/30 split", type=int, default=DEFAULT_SEED
)


@command(*CASE_OPTIONS, OUTPUT_OPTION)
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the class balance, ages and conditions of positive cases."""
    cases_df = read_cases(spark, args, RESULT, *MODEL_COLUMNS)
    return exploration.profile_cohort(cases_df, args.output)["summary"].orderBy(
        "feature", "value"
    )


@command(
    *CASE_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--top", "how many states to chart (default: %(default)s)", type=int, default=10
    ),
    option("--states", "consider only these states", nargs="+", default=()),
    option(
        "--date-columns",
        "the dates to chart (default: symptoms and deaths)",
        nargs="+",
        default=(),
    ),
    option(
        "--wide",
        "write tables with a column named after each state",
        action="store_true",
        default=False,
    ),
)
def state_series(spark: SparkSession, args: Namespace) -> None:
    """Write daily and cumulative time series for the states with the most positive cases."""
    date_columns = {
        column: column for column in args.date_columns
    } or CASE_AND_DEATH_DATES
    cases_df = read_cases(spark, args, RESULT, STATE, *date_columns.values())
    if args.states:
        cases_df = filter_by_values(cases_df, STATE, args.states)
    write_series = (
        exploration.chart_states_by_name
        if args.wide
        else exploration.chart_state_series
    )
    write_series(cases_df, args.output, args.top, date_columns)


@command(*CASE_OPTIONS, OUTPUT_OPTION, FORMULA, ALPHA_OPTION, SEED_OPTION)
def train_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the class-weighted hospitalisation model on all complete cases and write an evaluation report."""
    records_df, spec = read_study(spark, args, with_rejected=True)
    is_rejected = case_csv.is_rejected() if args.format == "csv" else None
    return modelling.train_and_report(
        records_df, args.output, spec, args.alpha, args.seed, is_rejected
    )["summary"]


@command(*CASE_OPTIONS, OUTPUT_OPTION, FORMULA, SEED_OPTION)
def baseline_trial(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and evaluate the model without class weights or scaling."""
    cases_df, spec = read_study(spark, args, RESULT)
    return modelling.run_baseline_trial(cases_df, args.output, spec, args.seed)[
        "summary"
    ]


@command(*CASE_OPTIONS, OUTPUT_OPTION, FORMULA, SEED_OPTION)
def compare_selection(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare models trained on positive cases with and without chi-square feature selection."""
    cases_df, spec = read_study(spark, args, RESULT)
    return modelling.compare_selection(cases_df, args.output, spec, args.seed)["models"]


@command(
    *CASE_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--trial",
        "a covariate set; repeatable",
        nargs=2,
        metavar=("NAME", "FORMULA"),
        action="append",
        default=[],
    ),
    SEED_OPTION,
)
def trials(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate several covariate sets and select the best one."""
    trial_columns = [
        column for _, formula in args.trial for column in formula_columns(formula)
    ]
    cases_df = read_cases(
        spark,
        args,
        RESULT,
        *(trial_columns or StudySpec.union(modelling.TRIALS.values()).columns),
    )
    specs = {
        name: StudySpec.from_formula(formula, cases_df.schema, HOSPITALISED)
        for name, formula in args.trial
    }
    return modelling.run_trials(
        cases_df, args.output, specs or modelling.TRIALS, seed=args.seed
    )["trials"]


@command(
    *CASE_OPTIONS,
    OUTPUT_OPTION,
    FORMULA,
    option("--folds", "how many folds (default: %(default)s)", type=int, default=FOLDS),
)
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the model on held-out cases: class weights, ablation, calibration and cross-validation."""
    cases_df, spec = read_study(spark, args, CASE_ID, RESULT)
    return modelling.validate_model(cases_df, args.output, spec, args.folds)[
        "folds"
    ].orderBy("fold")


@command(
    *CASE_OPTIONS,
    OUTPUT_OPTION,
    FORMULA,
    option("--event", "the outcome value to model", default=HOSPITALISED),
)
def inference(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a binomial model and report each term's standard error and significance."""
    report_args = (args.output, args.formula, args.event)
    if args.format == "csv":
        return modelling.report_inference_on_csv(
            spark, args.input, *report_args, args.multiline
        )["terms"].orderBy("term")
    return modelling.report_inference(read_cases(spark, args), *report_args)[
        "terms"
    ].orderBy("term")


@command(*CASE_OPTIONS, OUTPUT_OPTION, FORMULA)
def backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an expanding-window backtest: for each month, train on all earlier cases and evaluate on that month."""
    cases_df, spec = read_study(spark, args, RESULT, VISIT_DATE)
    return monitoring.backtest(cases_df, args.output, spec)["months"].orderBy("month")


@command(*CASE_OPTIONS, OUTPUT_OPTION, FORMULA)
def compare_admissions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare observed and expected hospitalisations by region and sector, adjusting for case mix."""
    cases_df, spec = read_study(spark, args, RESULT, STATE, MUNICIPALITY, SECTOR)
    admissions_df = monitoring.compare_admissions(cases_df, args.output, spec)[
        "admissions"
    ]
    return admissions_df.filter("level = 'state'").orderBy("entidad")


@command(*CASE_OPTIONS, OUTPUT_OPTION, SEED_OPTION)
def full_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the cohort profile, state time series and model comparison, and combine their findings."""
    report = study.run_study(
        read_cases(spark, args, *study.STUDY_COLUMNS), args.output, args.seed
    )
    return report["findings"].orderBy("topic", "subject", "measure")


@command(
    option(
        "--name",
        "one of: %(choices)s",
        choices=tuple(discover_queries()),
        metavar="NAME",
    ),
    option("--data-dir", "the folder that holds the case tables"),
    option("--output", "a new folder to write the whole result to", default=None),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a directory of case tables."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    return (
        write_report({args.name: result_df}, args.output)[args.name]
        if args.output
        else result_df
    )


COMMANDS = (
    profile,
    state_series,
    train_report,
    baseline_trial,
    compare_selection,
    trials,
    validate,
    inference,
    backtest,
    compare_admissions,
    full_study,
    query,
)
