"""Write a report as a directory with one Parquet table per result."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardcast import files
from wardcast.runtime import map_concurrently

Report = dict[str, DataFrame]


def write_report(tables: Mapping[str, DataFrame], location: str) -> Report:
    """Write the tables concurrently and read them back. An existing report is never overwritten."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        path = files.join(location, name)
        tables[name].write.parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    return dict(zip(tables, map_concurrently(spark, write_table, tables), strict=True))
