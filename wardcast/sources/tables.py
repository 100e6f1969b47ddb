"""Read the Parquet tables in a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast import files, schema
from wardcast.runtime import create_small_df, repartition_for_parsing

TABLE_SCHEMAS = {
    "case_records": schema.CASE_SCHEMA,
    "case_updates": schema.UPDATE_SCHEMA,
    "case_csv_lines": schema.CSV_LINE_SCHEMA,
    "api_pages": schema.API_PAGE_SCHEMA,
    "test_subjects": schema.SUBJECT_SCHEMA,
    "triage_scores": schema.TRIAGE_SCORE_SCHEMA,
    "state_lists": schema.STATE_LIST_SCHEMA,
}

# Tables of raw text, where parsing a row costs far more than reading it.
RAW_TABLES = ("case_csv_lines", "api_pages")

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        files.join(data_dir, f"{table}.parquet")
    )
    return repartition_for_parsing(df) if table in RAW_TABLES else df


def read_or_empty(
    spark: SparkSession, path: str, table_schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_small_df(spark, [], table_schema)
    return spark.read.schema(table_schema).parquet(path).select(*table_schema.names)


def stream_landing_files(
    spark: SparkSession,
    landing_path: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the named table's schema.

    By default, a backlog is split into micro-batches sized to the cluster, which limits reprocessing after a failure.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    stream = reader.parquet(landing_path)
    return (
        repartition_for_parsing(
            stream, spark.read.schema(stream.schema).parquet(landing_path)
        )
        if table in RAW_TABLES
        else stream
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an existing table as a stream without copying its files."""
    # A streaming source must be a directory or a glob; a glob also matches a single-file table.
    return stream_landing_files(
        spark, files.join(data_dir, f"{{{table}.parquet}}"), table
    )
