"""A fitted risk model: an encoding with one coefficient per feature."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardcast.functions import sql
from wardcast.functions.arithmetic import logistic
from wardcast.models.encoding import Encoding, Feature, code_sql
from wardcast.operators.confusion import DEFAULT_THRESHOLD

INTERCEPT = "intercept"
INCOMPLETE = "incomplete"
UNSEEN = "unseen"
SCORED = "scored"


@dataclass(frozen=True)
class RiskModel:
    """The encoding and coefficients needed to score rows. Scoring is a projection: no join, shuffle or Python worker."""

    encoding: Encoding
    intercept: float
    coefficients: tuple[float, ...]

    @property
    def slopes(self) -> dict[Feature, float]:
        return dict(zip(self.encoding.features, self.coefficients, strict=True))

    @property
    def terms(self) -> list[tuple[str, float]]:
        """Each term's name and coefficient, starting with the intercept."""
        return [
            (INTERCEPT, self.intercept),
            *((feature.name, slope) for feature, slope in self.slopes.items()),
        ]

    def log_odds(self) -> Column:
        """Return the linear predictor, using one lookup per column that checks the most frequent levels first.

        The result is null if a covariate is null or has a value unseen in training.
        """
        return expr(self._log_odds_sql())

    def probability(self) -> Column:
        """Return the probability of label 1, or null where the log-odds are null."""
        return logistic(self.log_odds())

    def score(self, df: DataFrame) -> DataFrame:
        """Add the probability ``p1``, the ``prediction``, and a ``status`` that explains any nulls in them."""
        return df.drop("p1", "status", "prediction").selectExpr("*", *self.score_sql())

    def score_sql(self) -> list[str]:
        """Return the SQL expressions for the columns that :meth:`score` adds."""
        is_complete = sql.all_not_null(self.encoding.columns)
        return [
            f"1 / (1 + exp(-({self._log_odds_sql()}))) AS p1",
            f"if(p1 IS NOT NULL, '{SCORED}', if({is_complete}, '{UNSEEN}', '{INCOMPLETE}')) AS status",
            f"int(p1 > {DEFAULT_THRESHOLD}) AS prediction",
        ]

    def numeric_part_sql(self) -> str:
        """Return the SQL expression for the intercept plus the numeric columns' contribution to the log-odds."""
        slopes = self.slopes
        numeric_features = map(Feature, self.encoding.ranges)
        products = (
            f"{sql.number(slopes.get(feature, 0))} * {self.encoding.value_sql(feature)}"
            for feature in numeric_features
        )
        return " + ".join((sql.number(self.intercept), *products))

    def effects(self, column: str, values: Iterable[str]) -> dict[str, float]:
        """Return the log-odds contribution of each given value of a categorical column."""
        slopes = self.slopes
        return {value: slopes.get(Feature(column, value), 0.0) for value in values}

    def _log_odds_sql(self) -> str:
        levels = self.encoding.levels.items()
        effects = (
            sql.map_lookup(sql.map_literal(self.effects(column, values)), column)
            for column, values in levels
        )
        return " + ".join((self.numeric_part_sql(), *effects))


def score_with_models(df: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Return each row once per ``model`` whose covariates are all non-null, with the log-odds as ``score``.

    Values unseen in training are treated as the reference level, so that no holdout row is dropped. Each row's
    values are looked up once, as indices into per-model effect arrays that share the same layout.
    """
    levels: dict[str, set[str]] = defaultdict(set)
    for model in models.values():
        for column, values in model.encoding.levels.items():
            levels[column].update(values)

    # The array has three parts per column: the effect of a null, of an unseen value, and of each level.
    # A null in a column that a model needs makes its score NaN, which is used to filter those rows out.
    index_exprs = []
    effects = {name: [] for name in models}
    offset = 0
    for column, known_values in levels.items():
        values = sorted(known_values)
        level_index = code_sql(column, values, first=offset + 2)
        index_exprs.append(
            f"coalesce({level_index}, if({sql.name(column)} IS NULL, {offset}, {offset + 1}))"
        )
        for name, model in models.items():
            null_effect = math.nan if column in model.encoding.levels else 0.0
            effects[name] += [null_effect, 0.0, *model.effects(column, values).values()]
        offset += 2 + len(values)

    model_structs = ", ".join(
        f"({sql.text(name)} AS model, {model.numeric_part_sql()} AS _start, {sql.double_array_literal(effects[name])} AS _effects)"
        for name, model in models.items()
    )
    score_expr = " + ".join(
        ("_start", *(f"_effects[_positions[{i}]]" for i in range(len(index_exprs))))
    )
    return (
        df.selectExpr("*", f"{sql.array(index_exprs, 'int')} AS _positions")
        .selectExpr("*", f"inline(array({model_structs}))")
        .selectExpr("* EXCEPT (_positions, _start, _effects)", f"{score_expr} AS score")
        .filter("nanvl(score, NULL) IS NOT NULL")
    )
