"""Risk model monitoring: monthly backtests and observed-to-expected admission ratios by location."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    grouping,
    lit,
    trunc,
    try_divide,
    when,
)

from wardcast.models.encoding import Encoding
from wardcast.models.evaluation import compute_operating_points, compute_model_metrics
from wardcast.models.fitting import fit_logistic
from wardcast.models.newton import NotConverged
from wardcast.models.patterns import count_patterns
from wardcast.models.risk import RiskModel
from wardcast.operators.sampling import TRAIN
from wardcast.operators.tallies import aggregate_tally
from wardcast.runtime import map_concurrently, create_small_df
from wardcast.spec import HOSPITALISATION, StudySpec

log = logging.getLogger(__name__)


def run_monthly_backtest(
    cohort_df: DataFrame, date_column: str, spec: StudySpec = HOSPITALISATION
) -> DataFrame:
    """For each month after the first, train a weighted model on all earlier cases and evaluate it on that month.

    Cases with a value unseen in training are counted in ``n_unseen`` and excluded from evaluation. ``auroc``
    and ``log_loss`` are null for a month whose model cannot be fitted. The cohort is scanned once.
    """
    dated_df = cohort_df.dropna(subset=[date_column]).withColumn(
        "month", trunc(date_column, "month")
    )
    patterns_df = count_patterns(dated_df, spec.with_categorical("month"))
    monthly_counts = {
        month: (n, events)
        for month, n, events in sorted(aggregate_tally(patterns_df, "month").collect())
    }

    def evaluate_month(month: date) -> tuple:
        n_train, events = map(
            sum,
            zip(
                *(
                    counts
                    for other_month, counts in monthly_counts.items()
                    if other_month < month
                )
            ),
        )
        train_df = patterns_df.filter(col("month") < month)
        encoding = Encoding.learn(train_df, spec)
        model = (
            _fit_if_possible(train_df, encoding, month)
            if 0 < events < n_train
            else None
        )
        test_df = patterns_df.filter((col("month") == month) & encoding.is_known())
        fallback_model = RiskModel(encoding.keeping(()), 0.0, ())
        metrics = compute_model_metrics(
            compute_operating_points(test_df, {"earlier": model or fallback_model})
        )["earlier", TRAIN]
        quality_metrics = (metrics.auroc, metrics.log_loss) if model else (None, None)
        return (
            month,
            n_train,
            monthly_counts[month][0] - metrics.n,
            metrics.n,
            metrics.tp + metrics.fn,
            *quality_metrics,
        )

    schema = (
        "month date, n_train bigint, n_unseen bigint, n_test bigint, n_hospitalised bigint,"
        " auroc double, log_loss double"
    )
    return create_small_df(
        cohort_df.sparkSession,
        map_concurrently(
            cohort_df.sparkSession, evaluate_month, list(monthly_counts)[1:]
        ),
        schema,
    )


def compute_observed_expected_ratios(
    tally_df: DataFrame, model: RiskModel, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``observed`` and ``expected`` events and their ratio for each group of each named grouping set.

    A ratio above 1 means more events than the group's case mix explains. Null keys form their own group.
    ``level`` holds the name of the grouping set, and columns outside that set are also null.
    """
    columns = list(
        dict.fromkeys(column for keys in grouping_sets.values() for column in keys)
    )
    pre_aggregated_df = tally_df.groupBy(*columns).agg(
        F.sum("n").alias("n"),
        F.sum("events").alias("events"),
        F.sum(col("n") * model.probability()).alias("risk"),
    )
    is_grouped_by = array(*(grouping(column) == 0 for column in columns))
    level = coalesce(
        *(
            when(is_grouped_by == lit([column in keys for column in columns]), name)
            for name, keys in grouping_sets.items()
        )
    )
    return (
        pre_aggregated_df.groupingSets(
            [list(keys) for keys in grouping_sets.values()], *columns
        )
        .agg(
            level.alias("level"),
            F.sum("n").alias("n"),
            expr("sum(events) observed"),
            expr("sum(risk) expected"),
        )
        .select(
            "level",
            *columns,
            "n",
            "observed",
            "expected",
            try_divide("observed", "expected").alias("ratio"),
        )
    )


def _fit_if_possible(
    train_df: DataFrame, encoding: Encoding, month: date
) -> RiskModel | None:
    try:
        return fit_logistic(train_df, encoding).model
    except NotConverged as exc:
        log.warning("no model for %s: %s", month, exc)
        return None
