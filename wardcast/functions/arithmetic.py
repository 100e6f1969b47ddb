"""Numeric column expressions that are safe on empty groups and extreme values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    when,
)


def sum_where(column: str, condition: Column) -> Column:
    """Sum a column over the rows that meet the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def floor_to_multiple(column: str, width: int) -> Column:
    return col(column) - pmod(column, lit(width))


def logistic(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + e^value)`` without overflow. This is the log-loss of label 0 at log-odds ``value``."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def log_loss(log_odds: Column) -> Column:
    """Return the negative log-likelihood of a tally row's ``n`` cases and ``events`` at the given log-odds."""
    return col("events") * softplus(-log_odds) + (col("n") - col("events")) * softplus(
        log_odds
    )


def count_above(descending_array: Column, threshold: Column, max_size: int) -> Column:
    """Count the elements of a descending array that exceed the threshold, using binary search."""
    strides = [1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        return when(
            get(descending_array, acc + stride - 1) > threshold, acc + stride
        ).otherwise(acc)

    return aggregate(lit(strides), lit(0), advance)
