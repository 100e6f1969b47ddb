"""Helpers for building safely escaped SQL fragments.

An expression with a term per column or per category is far cheaper to pass to Spark as one string
than to build through individual Column API calls.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .=-]*")


def name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def as_text(column: str) -> str:
    """Cast a column to string, since categories of every type are compared as strings."""
    return f"string({name(column)})"


def text(value: str) -> str:
    """Build a string literal. Values with special characters are hex-encoded so parser settings cannot affect them."""
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when none of the columns is null."""
    return " AND ".join(f"{name(column)} IS NOT NULL" for column in columns) or "true"


def number(value: float) -> str:
    """Build a double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Build a constant array of doubles, encoded as a single token so it parses quickly at any length."""
    csv_values = ",".join(repr(float(value)) for value in values)
    return (
        f"cast(split('{csv_values}', ',') AS array<double>)"
        if csv_values
        else array((), "double")
    )


def array(items: Iterable[str], element_type: str) -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"cast(array({', '.join(items)}) AS array<{element_type}>)"


def map_literal(entries: Mapping[str, float], value_type: str = "double") -> str:
    """Build a map literal with string keys and numeric values."""
    keys = array(map(text, entries), "string")
    values = double_array_literal(entries.values())
    return f"map_from_arrays({keys}, cast({values} AS array<{value_type}>))"


def map_lookup(map_expr: str, column: str) -> str:
    """Look up a column's value in a string-keyed map, returning null for a missing or null key."""
    return f"try_element_at({map_expr}, {as_text(column)})"
