"""Read directories of case CSV files, resolving each file's columns from its own header."""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    split,
    translate,
    when,
)

from wardcast.functions import sql
from wardcast.functions.parsing import (
    parse_csv_line,
    parse_csv_record,
    has_unclosed_quote,
)
from wardcast.operators.joins import join_dimension
from wardcast.runtime import collect_at_most, materialise, repartition_for_parsing
from wardcast.schema import CASE_COLUMNS, FULL_NAMES, MODEL_COLUMNS, SchemaMismatch
from wardcast.sources import case_csv, csv_records

MAX_HEADERS = 1_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_METADATA_COLUMNS = ("file", "line", "reason", "status")
_RESERVED_COLUMNS = (*_METADATA_COLUMNS, "layout", "fields", "skip", "parsed")


def read_case_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = MODEL_COLUMNS,
    multiline: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV from a file, directory or object-store URI and validate it like ``case_csv.validate_lines``.

    Columns are resolved from each file's normalised header (``TIPO PACIENTE`` becomes ``tipo_paciente``).
    Extra columns are kept as strings. A missing column is null, or raises ``SchemaMismatch`` if required.
    IDs and ages accept the full range of their integer types, so any table can round-trip through CSV.

    With ``multiline``, quoted fields may contain line breaks, and an unclosed quote pulls the following lines
    into its rejected record. In both modes, the blocks of a large file are read by separate tasks.
    """
    raw_lines = spark.read.text(path)
    headers = materialise(_extract_headers(raw_lines, multiline))
    distinct_headers = collect_at_most(
        headers.select("header").distinct(), MAX_HEADERS, "headers"
    )
    header_lines = sorted(row.header for row in distinct_headers)
    layouts = [_parse_column_names(header) for header in header_lines]
    for header, layout in zip(header_lines, layouts):
        missing = [column for column in required if column not in layout]
        duplicates = [column for column, count in Counter(layout).items() if count > 1]
        if missing or duplicates:
            file = headers.filter(col("header") == header).agg(F.min("file")).first()[0]
            raise SchemaMismatch(
                f"the header of {file} {'lacks' if missing else 'repeats'} {missing or duplicates}"
            )

    def with_layout(df: DataFrame) -> DataFrame:
        if len(layouts) < 2:
            return df.withColumn("layout", lit(0))
        layout_index = expr(
            sql.map_lookup(
                sql.map_literal(
                    {header: index for index, header in enumerate(header_lines)}, "int"
                ),
                "header",
            )
        )
        return join_dimension(
            df, headers.select("file", layout_index.alias("layout")), ["file"]
        )

    multiline_files = (
        [row.file for row in headers.filter("spans_lines").select("file").collect()]
        if multiline
        else []
    )
    single_line_records = raw_lines.filter(
        ~col("_metadata.file_path").isin(multiline_files)
    )
    lines = repartition_for_parsing(
        single_line_records.selectExpr("_metadata.file_path AS file", "value AS line")
    )
    if multiline_files:
        lines = lines.union(csv_records.read_records(spark, path, multiline_files))
    records = with_layout(lines).withColumn("fields", _fields(layouts, multiline))
    skip = _is_header_or_empty(header_lines)
    return case_csv.validate_fields(
        records, layouts or [CASE_COLUMNS], skip, case_csv.FULL_RANGE_FIELD_PARSERS
    ).drop("layout")


def get_extra_columns(validated: DataFrame) -> list[str]:
    """Return the data columns from :func:`read_case_csv` that are not in the case schema."""
    return [
        column
        for column in validated.columns
        if column not in (*_METADATA_COLUMNS, *CASE_COLUMNS)
    ]


def read_typed_records(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = MODEL_COLUMNS,
    multiline: bool = False,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse and materialise the accepted and rejected records once, inferring types for extra columns.

    Each extra column is cast to the narrowest type that fits all of its values in the accepted records.
    Columns in ``drop_columns`` are still validated, but are neither materialised nor returned.
    """
    validated = read_case_csv(spark, path, required, multiline)
    records = materialise(
        case_csv.prepare_for_storage(case_csv.records(validated)).drop(*drop_columns)
    )
    inferred_types = case_csv.infer_column_types(
        case_csv.accepted(records), get_extra_columns(records)
    )
    return records.withColumns(
        {
            column: col(sql.name(column)).try_cast(sql_type)
            for column, sql_type in inferred_types.items()
        }
    )


def _extract_headers(raw_lines: DataFrame, multiline: bool) -> DataFrame:
    """Return each ``file`` with its ``header`` (first non-empty line) and a ``spans_lines`` flag for multiline records."""
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file"),
        ltrim("value", lit(_BYTE_ORDER_MARK)).alias("line"),
        when(
            col("_metadata.file_block_start") == 0, monotonically_increasing_id()
        ).alias("order"),
        (lit(multiline) & has_unclosed_quote(col("value"))).alias("is_open"),
    )
    return (
        lines.filter("line != '' AND (order IS NOT NULL OR is_open)")
        .groupBy("file")
        .agg(
            min_by("line", "order").alias("header"),
            bool_or("is_open").alias("spans_lines"),
        )
        .filter("header IS NOT NULL")
    )


def _parse_column_names(header: str) -> list[str]:
    normalised = (
        re.sub(r"\W", "_", raw_name.strip().lower())
        for raw_name in next(csv.reader([header]))
    )
    names = [
        FULL_NAMES.get(name, name) or f"column_{position}"
        for position, name in enumerate(normalised, start=1)
    ]
    return [f"{name}_" if name in _RESERVED_COLUMNS else name for name in names]


def _fields(layouts: Sequence[Sequence[str]], multiline: bool) -> Column:
    def parse_with_field_count(field_count: int) -> Column:
        layout_indices = [
            index for index, layout in enumerate(layouts) if len(layout) == field_count
        ]
        return when(
            col("layout").isin(layout_indices),
            parse_csv_record(col("line"), field_count),
        )

    if multiline and layouts:
        return coalesce(*map(parse_with_field_count, set(map(len, layouts))))
    return parse_csv_line(col("line"))


def _is_header_or_empty(header_lines: Sequence[str]) -> Column:
    """Flag empty lines and headers, which may repeat in concatenated files. A reordered header fails the load."""
    line = col("line")
    file_header = expr(
        f"get({sql.array(map(sql.text, header_lines), 'string')}, layout)"
    )
    layouts_with_digits = [
        index for index, header in enumerate(header_lines) if re.search("[0-9]", header)
    ]

    def split_names(header: Column) -> Column:
        return split(translate(lower(header), f' ."{_BYTE_ORDER_MARK}', "__"), ",")

    column_order_error = raise_error(
        concat(lit("columns change their order within "), col("file"))
    )
    shared_name_count = size(
        array_intersect(split_names(line), array_remove(split_names(file_header), ""))
    )
    return (
        when(line.rlike("[0-9]") & ~col("layout").isin(layouts_with_digits), False)
        .when(
            line.isin("", _BYTE_ORDER_MARK)
            | (split_names(line) == split_names(file_header)),
            True,
        )
        .when(
            2 * shared_name_count > size(split_names(file_header)), column_order_error
        )
        .otherwise(False)
    )
