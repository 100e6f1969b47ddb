"""Strict parsers for string values. Invalid values become null instead of raising an error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_csv,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    split,
    transform,
    when,
)

# A comma and the field after it. Possessive quantifiers keep matching linear on lines of any length.
_CSV_FIELD = r',((?:"(?:[^"]++|"")*+)?+[^,]*+)'
# Within a quoted field: its opening quote, a doubled quote (one is kept) or its closing quote.
_CSV_QUOTING = r'\A"|"("?)'
# A line whose quotes only enclose whole fields, none of which contains a comma or a quote.
_NEEDLESSLY_QUOTED = r'\A(?:(?:"[^",]*+"|[^",]*+)(?:,|\z))*+\z'
# Any number of complete fields, followed by one with an unclosed quote.
_OPEN_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
# If the last unpaired quote ends a field, no quote is open. For most lines, checking a short suffix is enough.
_CLOSED_QUOTE = r'[^",]"(?:,(?:[^"]++|"")*+)?\z'
_LINE_END_CHARS = 32
# ``from_csv`` fails above this field count, and treats this character as end of input.
_FROM_CSV_MAX_FIELDS = 20_480
_FROM_CSV_END = "\uffff"


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. An unclosed quote extends to the end of the line.

    ``from_csv`` is unsuitable here: it does not report the field count, and it fails the whole task
    on a line with too many fields. Most lines only need a split on commas.
    """

    def unquote(field: Column) -> Column:
        return when(
            field.startswith('"'), regexp_replace(field, _CSV_QUOTING, "$1")
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD), 1)
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_NEEDLESSLY_QUOTED), split(replace(line, lit('"')), ","))
        .otherwise(transform(raw_fields, unquote))
    )


def parse_csv_record(record: Column, num_fields: int) -> Column:
    """Parse a possibly multiline CSV record expected to have ``num_fields`` fields. Empty fields may be null.

    With a known field count, ``from_csv`` is the fastest parser for quoted lines. Records that it does not
    support, or reports as corrupt, fall back to :func:`parse_csv_line`.
    """
    names = [f"field_{i}" for i in range(num_fields)]
    schema = ", ".join(f"{name} string" for name in (*names, "misshapen"))
    parsed = from_csv(
        record, schema, {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}
    )
    fields = bind_once(
        parsed,
        lambda row: when(
            row["misshapen"].isNull(), array(*(row[name] for name in names))
        ),
    )
    has_terminator = (
        record.contains("\n") | record.contains("\r") | record.contains(_FROM_CSV_END)
    )
    use_from_csv = (
        record.contains('"')
        & ~has_terminator
        & (octet_length(record) < _FROM_CSV_MAX_FIELDS)
    )
    return coalesce(when(use_from_csv, fields), parse_csv_line(record))


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a CSV line ends inside a quoted field. A field is quoted only if it starts with a quote."""
    return (
        line.contains('"')
        & ~right(line, lit(_LINE_END_CHARS)).rlike(_CLOSED_QUOTE)
        & line.rlike(_OPEN_QUOTE)
    )


def matches_sql(text: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the whole text matches the pattern."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def strict_cast_sql(text: str, pattern: str, sql_type: str) -> str:
    """Build a SQL cast that returns null unless the text matches the pattern and fits the type."""
    return f"if({matches_sql(text, pattern)}, try_cast({text} AS {sql_type}), NULL)"


def iso_date_sql(text: str) -> str:
    """Build a SQL expression that parses a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return strict_cast_sql(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator to block predicate pushdown, so downstream filters do not re-evaluate it."""
    return explode(array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return transform(array(expr), func)[0]
