"""Validate case CSV data line by line, so a malformed line never affects other lines or fails the load."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    when,
)

from wardcast.functions import sql
from wardcast.functions.parsing import (
    parse_csv_line,
    with_pushdown_barrier,
    iso_date_sql,
    matches_sql,
    strict_cast_sql,
)
from wardcast.schema import (
    AGE,
    CASE_COLUMNS,
    CASE_ID,
    DEATH_DATE,
    SYMPTOM_DATE,
    VISIT_DATE,
)

STATUSES = SKIPPED, ACCEPTED, REJECTED = "skipped", "accepted", "rejected"

FieldParser = Callable[[str], str]

# Parsers for the non-string columns, in the order in which failures are reported.
FIELD_PARSERS: dict[str, FieldParser] = {
    CASE_ID: partial(strict_cast_sql, pattern="[0-9]{1,18}", sql_type="bigint"),
    AGE: partial(strict_cast_sql, pattern="-?[0-9]{1,9}", sql_type="int"),
    SYMPTOM_DATE: iso_date_sql,
    VISIT_DATE: iso_date_sql,
    DEATH_DATE: iso_date_sql,
}
_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = _INTEGER_PATTERN + "(?:[.][0-9]+)?"
_FLOAT_PATTERN = _DECIMAL_PATTERN + "(?:[eE][-+]?[0-9]+)?"
FULL_RANGE_FIELD_PARSERS = FIELD_PARSERS | {
    CASE_ID: partial(strict_cast_sql, pattern=_INTEGER_PATTERN, sql_type="bigint"),
    AGE: partial(strict_cast_sql, pattern=_INTEGER_PATTERN, sql_type="int"),
}
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``, ``status`` and the typed case columns to rows of ``line_no`` and ``line``.

    Headers and empty lines are skipped. For a rejected line, ``reason`` names the first failed check.
    The case columns are only reliable for accepted lines.
    """
    return validate_fields(
        _split_fields(lines), [CASE_COLUMNS], skip=_is_header_or_empty()
    )


def validate_fields(
    df: DataFrame,
    layouts: Sequence[Sequence[str]],
    skip: Column,
    parsers: Mapping[str, FieldParser] = FIELD_PARSERS,
) -> DataFrame:
    """Validate pre-split ``fields`` as in :func:`validate_lines`. A row's ``layout`` is an index into ``layouts``."""
    columns = list(dict.fromkeys(chain(CASE_COLUMNS, *layouts)))
    if len(layouts) == 1:
        field_order, has_id_sql = layouts[0], str(CASE_ID in layouts[0])
    else:
        df = df.withColumn("fields", _reorder_fields(layouts, columns))
        field_order, has_id_sql = columns, _select_by_layout_sql(
            str(CASE_ID in layout) for layout in layouts
        )
    positions = {name: _position(name, field_order) for name in columns}
    cast_exprs = [
        f"{parser(f'get(fields, {positions[name]})')} AS {name}"
        for name, parser in parsers.items()
    ]
    parsed = F.expr(f"struct({', '.join(['fields', *cast_exprs])})")
    column_exprs = {
        name: f"nullif(get(parsed.fields, {position}), '')"
        for name, position in positions.items()
    }
    column_exprs |= {name: f"parsed.{name}" for name in parsers}
    return (
        df.select(
            *df.drop("fields").columns,
            skip.alias("skip"),
            with_pushdown_barrier(parsed).alias("parsed"),
        )
        .withColumn(
            "reason",
            with_pushdown_barrier(
                _first_failed_check(positions, len(field_order), has_id_sql)
            ),
        )
        .selectExpr(
            "* EXCEPT (skip, parsed)",
            f"CASE WHEN skip THEN '{SKIPPED}' WHEN reason IS NULL THEN '{ACCEPTED}' ELSE '{REJECTED}' END AS status",
            *(f"{expr} AS {sql.name(name)}" for name, expr in column_exprs.items()),
        )
    )


def records(validated: DataFrame) -> DataFrame:
    """Return the accepted and rejected rows, excluding skipped lines."""
    return validated.filter(col("status") != SKIPPED)


def is_rejected() -> Column:
    return col("status") == REJECTED


def accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted rows as typed cases with their lineage columns."""
    return validated.filter(col("status") == ACCEPTED).drop("line", "reason", "status")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw text and rejection reason."""
    return validated.filter(col("status") == REJECTED).drop("status", *CASE_COLUMNS)


def prepare_for_storage(validated: DataFrame) -> DataFrame:
    """Null out the raw ``line`` except on rejected rows, where it is needed to fix the record."""
    return validated.withColumn("line", when(col("status") == REJECTED, col("line")))


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, double, date or string) that fits all values, per file and field.

    Each value maps to a bitmask of compatible types. The bitwise AND is partially aggregated map-side,
    so a large file is processed by as many tasks as it has blocks.
    """
    return (
        _split_fields(lines.filter(~_is_header_or_empty()))
        .select("file_id", with_pushdown_barrier(col("fields")).alias("fields"))
        .filter(size("fields") == len(CASE_COLUMNS))
        .select("file_id", posexplode("fields").alias("position", "value"))
        .select(
            "file_id",
            (col("position") + 1).alias("field_no"),
            _compatible_type_mask("value").alias("fits"),
        )
        .groupBy("file_id", "field_no")
        .agg(count("fits").alias("n_values"), bit_and("fits").alias("fits"))
        .withColumn("inferred_type", _narrowest_type(col("fits")))
        .drop("fits")
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type of each given string column in one scan. Doubles may use scientific notation."""
    type_exprs = [
        _narrowest_type(
            bit_and(
                _compatible_type_mask(f"nvl({sql.name(column)}, '')", _FLOAT_PATTERN)
            )
        )
        for column in columns
    ]
    return dict(zip(columns, df.agg(*type_exprs).first())) if columns else {}


def _is_header_or_empty() -> Column:
    return (col("line_no") == 1) | (col("line") == "")


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", parse_csv_line(col("line")))


def _position(name: str, layout: Sequence[str]) -> int:
    return layout.index(name) if name in layout else -1


def _select_by_layout_sql(exprs: Iterable[str]) -> str:
    return f"get(array({', '.join(exprs)}), layout)"


def _reorder_fields(layouts: Sequence[Sequence[str]], columns: Sequence[str]) -> Column:
    """Reorder ``fields`` to match ``columns``; return an empty array if the field count differs from the layout's.

    Choosing each column's position by layout instead would generate a method too large for the JVM to compile.
    """
    field_count_sql = _select_by_layout_sql(str(len(layout)) for layout in layouts)
    positions_sql = _select_by_layout_sql(
        sql.array((str(_position(name, layout)) for name in columns), "int")
        for layout in layouts
    )
    return F.expr(
        f"if(size(fields) = {field_count_sql}, transform({positions_sql}, place -> get(fields, place)), array())"
    )


def _first_failed_check(
    positions: Mapping[str, int], field_count: int, has_id_sql: str
) -> Column:
    """Return the name of the first failed check, or null if the line is valid or skipped."""
    branches = [
        "WHEN skip THEN NULL",
        f"WHEN size(parsed.fields) != {field_count} THEN 'field_count'",
    ]
    for column in FIELD_PARSERS:
        position = positions[column]
        expects_value_sql = (
            has_id_sql if column == CASE_ID else f"get(parsed.fields, {position}) != ''"
        )
        branches.append(
            f"WHEN parsed.{column} IS NULL AND {expects_value_sql} THEN '{column}'"
        )
    return F.expr(f"CASE {' '.join(branches)} END")


def _narrowest_type(mask: Column) -> Column:
    return coalesce(
        *(
            when(mask.bitwiseAND(bit) != 0, sql_type)
            for sql_type, bit in _TYPE_BITS.items()
        ),
        lit("string"),
    )


def _compatible_type_mask(value: str, double_pattern: str = _DECIMAL_PATTERN) -> Column:
    """Return a bitmask of the types that a field can be parsed as, or null for an empty field."""
    int_bit, bigint_bit, double_bit, date_bit = _TYPE_BITS.values()
    bigint_sql = strict_cast_sql(value, _INTEGER_PATTERN, "bigint")
    # Strings that sort after the digits cannot be numbers or dates, which avoids most regex checks.
    return F.expr(f"""
        CASE WHEN {value} = '' THEN NULL
             WHEN {value} >= ':' THEN 0
             WHEN {bigint_sql} BETWEEN {-(2**31)} AND {2**31 - 1} THEN {int_bit | bigint_bit | double_bit}
             WHEN {bigint_sql} IS NOT NULL THEN {bigint_bit | double_bit}
             WHEN {matches_sql(value, double_pattern)} THEN {double_bit}
             WHEN {iso_date_sql(value)} IS NOT NULL THEN {date_bit}
             ELSE 0 END""")
