"""Marginal case and event counts per covariate value, used for encoding and feature selection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from wardcast.operators.tallies import aggregate_per_value, totals
from wardcast.runtime import collect_at_most
from wardcast.spec import StudySpec

# Default cardinality limit, enforced when levels are counted because a model's vocabulary is sent with every task.
MAX_LEVELS = 20_000


class Count(NamedTuple):
    n: int
    events: int


@dataclass(frozen=True)
class Margins:
    """Column statistics: ``counts`` per non-null value of categorical columns and ``ranges`` of numeric columns."""

    spec: StudySpec
    total: Count
    counts: Mapping[str, Mapping[str, Count]]
    ranges: Mapping[str, tuple[float, float] | None]

    @classmethod
    def of(
        cls, tally_df: DataFrame, spec: StudySpec, max_levels: int = MAX_LEVELS
    ) -> Margins:
        """Summarise a tally in one scan. Raise rather than truncate if there are over ``max_levels`` categories."""
        categorical_columns = spec.categorical
        min_max_exprs = [
            struct(F.min(column), F.max(column)).alias(column)
            for column in spec.numeric
        ]
        # Grouping by a constant column produces the grand total row.
        summary_df = aggregate_per_value(
            tally_df.withColumn("_all", lit("")),
            ("_all", *categorical_columns),
            [*totals(), *min_max_exprs],
        )
        rows = collect_at_most(
            summary_df.filter("value IS NOT NULL"), max_levels, "categories"
        )

        total = Count(0, 0)
        counts = {column: {} for column in categorical_columns}
        ranges = dict.fromkeys(spec.numeric)
        for column, value, n, events, *bounds in rows:
            if column in counts:
                counts[column][value] = Count(n, events)
                continue
            total = Count(n, events)
            for name, (low, high) in zip(spec.numeric, bounds, strict=True):
                ranges[name] = None if low is None else (float(low), float(high))
        return cls(spec, total, counts, ranges)
