"""Univariate feature selection: test each encoded feature for association with the outcome."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.distributions import chi_square_tail
from wardcast.models.encoding import Encoding, Feature
from wardcast.models.margins import MAX_LEVELS, Count, Margins
from wardcast.operators.association import (
    SIGNIFICANCE_LEVEL,
    anova,
    compute_chi_square_by_column,
)
from wardcast.runtime import create_small_df
from wardcast.spec import StudySpec

NumericTest = Literal["chi_square", "anova"]
CHI_SQUARE: NumericTest = "chi_square"
ANOVA: NumericTest = "anova"


class FeatureTest(NamedTuple):
    feature: Feature
    test: str
    statistic: float
    dof: int
    p_value: float


@dataclass(frozen=True)
class FeatureScreening:
    """An encoding and the result of testing each of its features against the outcome."""

    encoding: Encoding
    tests: Sequence[FeatureTest]

    @classmethod
    def run(
        cls,
        tally_df: DataFrame,
        spec: StudySpec,
        scaled: bool = False,
        numeric_test: NumericTest = CHI_SQUARE,
        max_levels: int = MAX_LEVELS,
    ) -> FeatureScreening:
        """Fit the encoding and test its features. Indicators always use a chi-square test.

        For a numeric feature, ``chi_square`` treats every distinct value as a category, so in a small cohort
        the many degrees of freedom can mask a monotonic trend; ``anova`` compares the class means.
        Neither test limits the cardinality of a numeric feature.
        """
        if numeric_test not in (CHI_SQUARE, ANOVA):
            raise ValueError(f"unknown test {numeric_test!r}")
        margins = Margins.of(tally_df, spec, max_levels)
        encoding = Encoding.from_margins(margins, scaled)
        total = margins.total
        chi_square_by_column = (
            compute_chi_square_by_column(tally_df, spec.numeric)
            if spec.numeric and numeric_test == CHI_SQUARE
            else {}
        )

        def run_test(feature: Feature) -> FeatureTest:
            if not feature.is_numeric:
                level_count = margins.counts[feature.column][feature.value]
                return _chi_square_test(
                    feature,
                    (
                        level_count,
                        Count(
                            total.n - level_count.n, total.events - level_count.events
                        ),
                    ),
                    total,
                )
            if numeric_test == CHI_SQUARE:
                statistic, dof = chi_square_by_column[feature.column]
                return FeatureTest(
                    feature, CHI_SQUARE, statistic, dof, chi_square_tail(statistic, dof)
                )
            return _anova_test(feature, tally_df)

        return cls(
            encoding,
            [run_test(feature) for feature in encoding.features] if total.n else [],
        )

    def select(self, alpha: float | None = None, limit: int | None = None) -> Encoding:
        """Select the features with a p-value below ``alpha``, keeping at most the ``limit`` most significant.

        With only ``limit`` set, even weak features are kept as long as the feature count is within the limit.
        """
        candidates = [
            test for test in self.tests if alpha is None or test.p_value < alpha
        ]
        candidates.sort(key=lambda test: (test.p_value, -test.statistic))
        return self.encoding.keeping(test.feature for test in candidates[:limit])

    def table(
        self, spark: SparkSession, alpha: float = SIGNIFICANCE_LEVEL
    ) -> DataFrame:
        """Return each feature's test result and its index before (``slot``) and after (``new_slot``) selection."""
        new_slots = {
            feature: slot for slot, feature in enumerate(self.select(alpha).features)
        }
        rows = [
            (feature.name, slot, *result, feature in new_slots, new_slots.get(feature))
            for slot, (feature, *result) in enumerate(self.tests)
        ]
        schema = (
            "feature string, slot int, test string, statistic double, dof int, p_value double,"
            " selected boolean, new_slot int"
        )
        return create_small_df(spark, rows, schema)


def _chi_square_test(
    feature: Feature, category_counts: Iterable[Count], total: Count
) -> FeatureTest:
    """Run Pearson's chi-square test without continuity correction."""
    nonzero_counts = [count for count in category_counts if count.n]
    event_rate = total.events / total.n
    if len(nonzero_counts) < 2 or event_rate in (0, 1):
        return FeatureTest(feature, CHI_SQUARE, 0.0, 0, 1.0)
    statistic = math.fsum(
        (events - n * event_rate) ** 2 / n for n, events in nonzero_counts
    ) / (event_rate * (1 - event_rate))
    dof = len(nonzero_counts) - 1
    return FeatureTest(
        feature, CHI_SQUARE, statistic, dof, chi_square_tail(statistic, dof)
    )


def _anova_test(feature: Feature, tally_df: DataFrame) -> FeatureTest:
    result = anova(tally_df, feature.column)
    if result.p_value is None:
        return FeatureTest(feature, ANOVA, 0.0, 0, 1.0)
    return FeatureTest(feature, ANOVA, result.f_statistic, 1, result.p_value)
