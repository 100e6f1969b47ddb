"""Input DataFrames shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators.cohort import positives, select_cohort
from wardcast.operators.tallies import as_tally
from wardcast.schema import MUNICIPALITY, STATE
from wardcast.sources.tables import read_table

# Reports use short names for the location columns.
_PLACE_NAMES = {STATE: "entidad", MUNICIPALITY: "municipio"}


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_records")


def read_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cases that tested positive, including duplicates."""
    return positives(read_cases(spark, data_dir)).withColumnsRenamed(_PLACE_NAMES)


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the modelling cohort: positive cases with non-null outcome, age, sex and flags, including duplicates."""
    return select_cohort(read_cases(spark, data_dir)).withColumnsRenamed(_PLACE_NAMES)


def read_cohort_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_tally(read_cohort(spark, data_dir))
