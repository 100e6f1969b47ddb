"""Helpers for declaring and running CLI commands, plus shared options and input readers."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardcast import files
from wardcast.jobs.history import open_current_cases
from wardcast.schema import CASE_SCHEMA, HOSPITALISED, enforce_schema
from wardcast.sources import case_csv, csv_files
from wardcast.sources.tables import TABLE_SCHEMAS
from wardcast.spec import HOSPITALISATION_FORMULA, StudySpec, formula_columns

MAX_DISPLAY_ROWS = 100

Action = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict]

log = logging.getLogger(__name__)


class Command(NamedTuple):
    name: str
    help: str
    options: tuple[Option, ...]
    run: Action


def command(*options: Option) -> Callable[[Action], Command]:
    """Declare a function as a CLI command. If it returns a DataFrame, the first rows are printed."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), inspect.getdoc(func), options, func
    )


def option(flag: str, help: str, **kwargs) -> Option:
    """Define a CLI option, which is required unless it has a default."""
    return flag, {"help": help, "required": "default" not in kwargs, **kwargs}


def build_parser(
    program: str, description: str, commands: Sequence[Command]
) -> ArgumentParser:
    parser = ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for cmd in commands:
        subparser = subparsers.add_parser(cmd.name, help=cmd.help, description=cmd.help)
        subparser.set_defaults(run=cmd.run)
        for flag, kwargs in cmd.options:
            subparser.add_argument(flag, **kwargs)
    return parser


def execute(parser: ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the selected command. The master and all Spark settings come from ``spark-submit`` or Spark's defaults."""
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"{parser.prog} {args.command}").getOrCreate()
    # Fail fast on a non-empty output path: the write would also fail, but only after the whole job has run.
    if getattr(args, "output", None) and files.children(spark, args.output):
        parser.error(f"{args.output} is not empty; earlier results are never replaced")
    if (result_df := args.run(spark, args)) is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


MULTILINE_OPTION = option(
    "--multiline",
    "let quoted CSV fields hold line breaks",
    action="store_true",
    default=False,
)
CASE_OPTIONS = (
    option("--input", "the cases: a file, folder or object-store address"),
    option(
        "--format",
        "csv (the default; lines that ingest-csv would quarantine are counted and left out), parquet,"
        " or current (a table kept by merge-updates)",
        choices=("csv", "parquet", "current"),
        default="csv",
    ),
    MULTILINE_OPTION,
)
OUTPUT_OPTION = option("--output", "a new folder for the results")
FORMULA = option(
    "--formula",
    "the model, as in 'tipo_paciente ~ sexo + edad'",
    default=HOSPITALISATION_FORMULA,
)
ALPHA_OPTION = option(
    "--alpha", "keep only features with a p-value below this", type=float, default=None
)
STORE_OPTION = option("--store", "the folder of the saved models")
VERSION_OPTION = option(
    "--version", "the model version (default: the newest)", type=int, default=None
)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return enforce_schema(spark.read.parquet(path), TABLE_SCHEMAS[table_name])


def read_cases(
    spark: SparkSession,
    args: Namespace,
    *required_columns: str,
    with_rejected: bool = False,
) -> DataFrame:
    """Read cases from ``--input``, keeping any extra columns. CSV input only needs to contain ``required_columns``."""
    if args.format == "csv":
        records_df = csv_files.read_typed_records(
            spark, args.input, required_columns, args.multiline
        )
        for reason, count in (
            case_csv.rejected(records_df).groupBy("reason").count().collect()
        ):
            log.warning("%d records are rejected for their %s", count, reason)
        return records_df if with_rejected else case_csv.accepted(records_df)
    if args.format == "parquet":
        cases_df = spark.read.parquet(args.input)
        enforce_schema(cases_df, CASE_SCHEMA)
        return cases_df
    table = open_current_cases(spark, args.input)
    if table.last_batch() < 0:
        raise FileNotFoundError(f"there is no table of current cases at {args.input}")
    return table.read()


def read_study(
    spark: SparkSession,
    args: Namespace,
    *required_columns: str,
    with_rejected: bool = False,
) -> tuple[DataFrame, StudySpec]:
    """Read the cases and return them with the ``StudySpec`` parsed from ``--formula``."""
    cases_df = read_cases(
        spark,
        args,
        *required_columns,
        *formula_columns(args.formula),
        with_rejected=with_rejected,
    )
    return cases_df, StudySpec.from_formula(args.formula, cases_df.schema, HOSPITALISED)
