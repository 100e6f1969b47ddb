"""Calibration: compare predicted probabilities with observed hospitalisation rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit

from wardcast.operators.tallies import mean

RISK_BANDS = 10


def compute_calibration_curve(
    tally_df: DataFrame, by: Sequence[str], n_bands: int = RISK_BANDS
) -> DataFrame:
    """Compute the mean score and observed rate per group and non-empty, equal-width ``score`` band.

    Bands are zero-indexed, and a score of 1 falls in the last band. ``brier`` is the band's mean squared error.
    """
    score = col("score")
    n = col("n")
    events = col("events")
    band = least(floor(score * n_bands), lit(n_bands - 1)).cast("int")
    squared_error = events * (1 - score) ** 2 + (n - events) * score**2
    return tally_df.groupBy(*by, band.alias("band")).agg(
        F.sum(n).alias("n"),
        F.sum(events).alias("n_hospitalised"),
        mean("score"),
        (F.sum(events) / F.sum(n)).alias("observed_rate"),
        (F.sum(squared_error) / F.sum(n)).alias("brier"),
    )
