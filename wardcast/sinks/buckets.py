"""Bucketed Parquet directories. Spark only supports bucketed reads and writes through a catalog table."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from wardcast.functions import sql


def register_bucketed_table(
    spark: SparkSession,
    location: str,
    schema_ddl: str,
    keys: Sequence[str],
    num_buckets: int,
    options: Mapping[str, str] | None = None,
) -> str:
    """Register ``location`` as an external table bucketed and sorted by ``keys``, and return the table name."""
    table_name = (
        f"wardcast_buckets_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    )
    keys_sql = ", ".join(map(sql.name, keys))
    options_sql = ", ".join(
        f"{sql.text(key)} = {sql.text(value)}" for key, value in (options or {}).items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet {options_sql and f'OPTIONS ({options_sql})'}"
        f" CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {num_buckets} BUCKETS LOCATION :folder",
        {"folder": location},
    )
    return table_name
