"""Feature encoding for covariates: category codes, one-hot indicators and min-max scaling.

An encoding is fitted in a single aggregation and applied as plain column expressions, which stay within
whole-stage codegen and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead, lit, row_number

from wardcast.functions import sql
from wardcast.models.margins import MAX_LEVELS, Count, Margins
from wardcast.operators.tallies import aggregate_per_value
from wardcast.spec import StudySpec

Baseline = Literal["rarest", "first"]


class Feature(NamedTuple):
    """A one-hot indicator for a column value, or a numeric column if ``value`` is None."""

    column: str
    value: str | None = None

    @property
    def is_numeric(self) -> bool:
        return self.value is None

    @property
    def name(self) -> str:
        return self.column if self.is_numeric else f"{self.column}={self.value}"


def category_index(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a lookup table of each value's ``code``, assigned by descending frequency, then by code point."""
    window = Window.partitionBy("column_name").orderBy(desc("n"), "value")
    return aggregate_per_value(counts, columns, [F.sum("n").alias("n")]).select(
        "*",
        (row_number().over(window) - 1).alias("code"),
        lead("n").over(window).isNull().alias("is_last"),
    )


@dataclass(frozen=True)
class Encoding:
    """A feature encoding fitted on one dataset that can be applied unchanged to any other."""

    levels: Mapping[str, tuple[str, ...]]
    ranges: Mapping[str, tuple[float, float] | None]
    features: tuple[Feature, ...]
    scaled: bool

    @classmethod
    def learn(
        cls,
        counts: DataFrame,
        spec: StudySpec,
        scaled: bool = False,
        baseline: Baseline = "rarest",
        max_levels: int = MAX_LEVELS,
    ) -> Encoding:
        """Fit an encoding by finding each categorical column's levels and each numeric column's range.

        Every level except the baseline gets an indicator; a full set would be collinear with the
        intercept. Levels are ordered by descending frequency for the ``rarest`` baseline, and by
        code point for ``first``, as in statistical packages.
        """
        return cls.from_margins(Margins.of(counts, spec, max_levels), scaled, baseline)

    @classmethod
    def from_margins(
        cls, margins: Margins, scaled: bool = False, baseline: Baseline = "rarest"
    ) -> Encoding:
        levels = {
            column: _order_categories(margins.counts[column], baseline)
            for column in margins.spec.categorical
        }
        indicators = [
            Feature(column, value)
            for column, values in levels.items()
            for value in (values[:-1] if baseline == "rarest" else values[1:])
        ]
        return cls(
            levels,
            margins.ranges,
            (*indicators, *map(Feature, margins.spec.numeric)),
            scaled,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.levels, *self.ranges)

    @property
    def indicators(self) -> list[Feature]:
        return [feature for feature in self.features if not feature.is_numeric]

    def keeping(self, features: Iterable[Feature]) -> Encoding:
        """Return a copy with only the given features, in their original order."""
        selected = set(features)
        return replace(
            self,
            features=tuple(feature for feature in self.features if feature in selected),
        )

    def without(self, column: str) -> Encoding:
        return self.keeping(
            feature for feature in self.features if feature.column != column
        )

    def is_known(self) -> Column:
        """Return whether every categorical value in a row was seen during fitting."""
        return self.count_unknown() == 0

    def count_unknown(self) -> Column:
        """Count the null or unseen categorical values in each row."""
        unknown_flags = (
            f"int({code_sql(column, values)} IS NULL)"
            for column, values in self.levels.items()
        )
        return expr(" + ".join(unknown_flags) or "0")

    def codes(self) -> Column:
        """Return an array of category codes. Null and unseen values get the code after the last level."""
        code_exprs = (
            f"coalesce({code_sql(column, values)}, {len(values)})"
            for column, values in self.levels.items()
        )
        return expr(sql.array(code_exprs, "int"))

    def value_sql(self, feature: Feature) -> str:
        """Return the SQL expression for a feature. Scaling maps the fitted range to [0, 1] without clipping."""
        if not feature.is_numeric:
            return (
                f"double({sql.as_text(feature.column)} <=> {sql.text(feature.value)})"
            )
        column = sql.name(feature.column)
        if not self.scaled:
            return f"double({column})"
        if (fitted_range := self.ranges[feature.column]) is None:
            return "double(NULL)"
        low, high = fitted_range
        if low == high:
            return f"if({column} IS NULL, NULL, 0.5D)"
        return f"(({column} - {sql.number(low)}) / {sql.number(high - low)})"

    def dense(self) -> Column:
        """Return all features as an array of doubles."""
        return expr(sql.array(map(self.value_sql, self.features), "double"))

    def sparse(self) -> list[Column]:
        """Return sparse vector columns: size (``n_features``), non-zero indices (``slots``) and values (``entries``)."""
        index_exprs, value_exprs, offset = [], [], 0
        for column, group in groupby(self.features, key=lambda feature: feature.column):
            features = list(group)
            if column in self.levels:
                index_expr = code_sql(
                    column, [feature.value for feature in features], first=offset
                )
                index_exprs.append(f"coalesce({index_expr}, -1)")
                value_exprs.append(f"double({index_expr} IS NOT NULL)")
            else:
                value_exprs.append(self.value_sql(features[0]))
                index_exprs.append(f"if({value_exprs[-1]} = 0, -1, {offset})")
            offset += len(features)
        return [
            lit(len(self.features)).alias("n_features"),
            expr(f"array_remove({sql.array(index_exprs, 'int')}, -1) AS slots"),
            expr(f"array_remove({sql.array(value_exprs, 'double')}, 0D) AS entries"),
        ]


def _order_categories(
    counts: Mapping[str, Count], baseline: Baseline
) -> tuple[str, ...]:
    if baseline == "rarest":
        return tuple(sorted(counts, key=lambda value: (-counts[value].n, value)))
    return tuple(sorted(counts))


def code_sql(column: str, values: Iterable[str], first: int = 0) -> str:
    """Return SQL mapping a column to its index in ``values``, starting at ``first``. Null or unlisted values give null."""
    codes = {value: code for code, value in enumerate(values, first)}
    return sql.map_lookup(sql.map_literal(codes, "int"), column)
