"""One small class-weighted model per region, all fitted in a single job.

MLlib fits one model per job, which would require a loop over the regions. Instead, Spark aggregates each
region to its covariate patterns, at most sixteen per distinct age, and a task fits the model in memory.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.models.newton import Factor, NotConverged, LikelihoodStats, maximise
from wardcast.operators.tallies import aggregate_tally
from wardcast.runtime import distribute_library
from wardcast.schema import AGE, MALE, SEX, YES

MIN_ROWS_PER_LABEL = 50

# The main risk factors other than age, as indicator name -> (column, value).
RISK_FACTORS = {
    "hombre": (SEX, MALE),
    "diabetes": ("diabetes", YES),
    "hipertension": ("hipertension", YES),
    "obesidad": ("obesidad", YES),
}


def compute_regional_odds_ratios(
    tally_df: DataFrame, region_column: str, min_rows: int = MIN_ROWS_PER_LABEL
) -> DataFrame:
    """Return each region's case counts and its odds ratios per year of age and for each risk factor.

    The ratios are null if a region has fewer than ``min_rows`` cases of either label or its fit does not converge.
    """
    feature_columns = [AGE, *RISK_FACTORS]

    def fit_region(key: tuple, patterns_pdf: pd.DataFrame) -> pd.DataFrame:
        events = patterns_pdf["events"].to_numpy()
        non_events = patterns_pdf["n"].to_numpy() - events
        odds_ratios = [None] * len(feature_columns)
        if min(events.sum(), non_events.sum()) >= max(min_rows, 1):
            with suppress(NotConverged):
                odds_ratios = np.exp(
                    _fit_balanced_slopes(
                        patterns_pdf[feature_columns].to_numpy(float),
                        events,
                        non_events,
                    )
                )
        return pd.DataFrame(
            [(*key, events.sum() + non_events.sum(), events.sum(), *odds_ratios)]
        )

    indicators = [
        (col(column) == value).alias(name)
        for name, (column, value) in RISK_FACTORS.items()
    ]
    ratio_columns = ", ".join(f"or_{column} double" for column in feature_columns)
    schema = f"{tally_df.select(region_column).schema.toDDL()}, n_rows bigint, n_hospitalised bigint, {ratio_columns}"
    patterns_df = aggregate_tally(
        tally_df.dropna(subset=[region_column]), region_column, AGE, *indicators
    )
    distribute_library(tally_df.sparkSession)
    return patterns_df.groupBy(region_column).applyInPandas(fit_region, schema)


def _fit_balanced_slopes(
    features: np.ndarray, events: np.ndarray, non_events: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with balanced class weights by Newton's method and return its slopes."""
    design_columns = np.vstack(
        [np.ones(len(features)), (features - np.median(features, axis=0)).T]
    )
    majority_count = max(events.sum(), non_events.sum())
    weighted_counts = (
        counts * (majority_count / counts.sum()) for counts in (events, non_events)
    )
    compute_stats = partial(
        LikelihoodStats.of, list(map(Factor.numeric, design_columns)), *weighted_counts
    )
    return maximise(compute_stats, np.zeros(len(design_columns))).coefficients[1:]
