"""Queries over the raw inputs: regional CSV files and landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.jobs.ingest import build_api_cohort, load_case_csv
from wardcast.operators.audit import reconcile
from wardcast.plans.inputs import read_cases
from wardcast.runtime import create_scratch_dir
from wardcast.schema import CASE_ID
from wardcast.sources import api, case_csv
from wardcast.sources.tables import read_table


def csv_case_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines into a typed case table, quarantine invalid lines, and return the loaded table."""
    validated_df = case_csv.validate_lines(
        read_table(spark, data_dir, "case_csv_lines")
    )
    return load_case_csv(validated_df, create_scratch_dir(spark, "csv-ingest"))[
        "cases"
    ].drop("file_id", "line_no")


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that fail schema validation, each with its first failed check, for correction."""
    return case_csv.rejected(
        case_csv.validate_lines(read_table(spark, data_dir, "case_csv_lines"))
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's field types from all of its values to detect schema drift."""
    return case_csv.infer_field_types(read_table(spark, data_dir, "case_csv_lines"))


def api_records_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid API responses into one typed case row per record."""
    return api.flatten_cases(read_table(spark, data_dir, "api_pages")).drop(
        "fetched_at"
    )


def api_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API request's outcome and compare its record count with the reported hit count."""
    audit_df = api.audit_pages(read_table(spark, data_dir, "api_pages"))
    return audit_df.select("page_id", "outcome", "nhits", "n_records", "n_missing")


def api_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive cases from the API that have all eighteen study fields populated."""
    return build_api_cohort(
        read_table(spark, data_dir, "api_pages"),
        create_scratch_dir(spark, "api-cohort"),
    )["cohort"]


def api_case_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile API records with the case file by case ID, counting matches and mismatches per column."""
    api_df = api.flatten_cases(read_table(spark, data_dir, "api_pages"))
    return reconcile(api_df, read_cases(spark, data_dir), CASE_ID)
