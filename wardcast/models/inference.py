"""Statistical inference for the binomial model: standard errors, significance tests and goodness of fit."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardcast.functions.arithmetic import log_loss, sum_where
from wardcast.functions.distributions import normal_two_sided_p_value
from wardcast.models.encoding import Encoding
from wardcast.models.fitting import fit_logistic
from wardcast.models.patterns import (
    INCOMPLETE,
    USED,
    count_by_row_status,
    filter_by_split,
    get_row_status_conditions,
)
from wardcast.runtime import create_small_df
from wardcast.schema import HOSPITALISED
from wardcast.spec import HOSPITALISATION_FORMULA, StudySpec


class BinomialModel:
    """A maximum-likelihood logistic regression on all complete rows, without weights, scaling or a holdout set.

    The reference level of each categorical term is its first value in code point order.
    """

    def __init__(
        self,
        rows: DataFrame,
        formula: str = HOSPITALISATION_FORMULA,
        event: str = HOSPITALISED,
        is_rejected: Column | None = None,
    ) -> None:
        spec = StudySpec.from_formula(formula, rows.schema, event)
        self.patterns = count_by_row_status(
            rows, spec, get_row_status_conditions(spec, is_rejected)
        )
        used_df = filter_by_split(self.patterns, USED)
        self.fit = fit_logistic(
            used_df, Encoding.learn(used_df, spec, baseline="first"), weighted=False
        )

    def terms(self) -> DataFrame:
        """Return each term's estimate, standard error, z-statistic and two-sided p-value.

        The last three are null for a term that is collinear with others or perfectly separates the classes.
        """
        rows = []
        for (term, estimate), std_error in zip(
            self.fit.model.terms, self.fit.std_errors, strict=True
        ):
            z_test = (
                (None, None)
                if std_error is None
                else (
                    estimate / std_error,
                    normal_two_sided_p_value(estimate / std_error),
                )
            )
            rows.append((term, estimate, std_error, *z_test))
        schema = (
            "term string, estimate double, std_error double, z double, p_value double"
        )
        return create_small_df(self.patterns.sparkSession, rows, schema)

    def summary(self) -> DataFrame:
        """Return one row with used and dropped row counts, deviances, degrees of freedom, AIC and convergence."""
        n = self.fit.n
        events = self.fit.events
        n_terms = len(self.fit.model.terms)
        null_deviance = 2 * sum(
            count * math.log(n / count) for count in (events, n - events) if count
        )
        totals_df = self.patterns.withColumn("log_odds", self.fit.model.log_odds()).agg(
            sum_where("n", col("side") == USED).alias("n_rows"),
            sum_where("n", col("side") == INCOMPLETE).alias("n_dropped"),
            lit(n_terms).alias("n_terms"),
            lit(float(null_deviance)).alias("null_deviance"),
            (2 * F.sum(when(col("side") == USED, log_loss(col("log_odds"))))).alias(
                "residual_deviance"
            ),
        )
        return totals_df.selectExpr(
            "*",
            "n_rows - 1 AS df_null",
            "n_rows - n_terms AS df_residual",
            "residual_deviance + 2 * n_terms AS aic",
            f"{self.fit.iterations} AS iterations",
            f"{self.fit.converged} AS converged",
        )
