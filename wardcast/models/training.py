"""Model training and its configuration: encoding, feature selection and fitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardcast.models.encoding import Encoding
from wardcast.models.fitting import FitResult, fit_logistic
from wardcast.models.margins import MAX_LEVELS
from wardcast.models.patterns import count_patterns, filter_by_split
from wardcast.models.selection import CHI_SQUARE, NumericTest, FeatureScreening
from wardcast.operators.cohort import is_complete
from wardcast.operators.sampling import TRAIN
from wardcast.spec import HOSPITALISATION, StudySpec


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for encoding, feature selection and model fitting.

    ``alpha`` is the p-value threshold for keeping a feature, ``max_features`` keeps only that many of the most
    significant, and ``numeric_test`` chooses the test for numeric features. Encoding and selection use only the
    training rows unless ``prepare_on_all_rows`` is set, which guarantees that no test value is unseen but
    leaks test data into the features. More than ``max_levels`` categories raise an error.
    """

    spec: StudySpec = HOSPITALISATION
    weighted: bool = True
    scaled: bool = True
    alpha: float | None = None
    max_features: int | None = None
    numeric_test: NumericTest = CHI_SQUARE
    prepare_on_all_rows: bool = False
    max_levels: int = MAX_LEVELS


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def train(
    patterns_df: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    side: str = TRAIN,
) -> FitResult:
    """Train a model on the split named by ``side``, excluding patterns with a null in any of its covariates."""
    complete_df = patterns_df.filter(is_complete(config.spec.covariates))
    train_df = filter_by_split(complete_df, side)
    encoding_input_df = complete_df if config.prepare_on_all_rows else train_df
    if config.alpha is None and config.max_features is None:
        encoding = Encoding.learn(
            encoding_input_df, config.spec, config.scaled, max_levels=config.max_levels
        )
    else:
        screening = FeatureScreening.run(
            encoding_input_df,
            config.spec,
            config.scaled,
            config.numeric_test,
            config.max_levels,
        )
        encoding = screening.select(config.alpha, config.max_features)
    return fit_logistic(train_df, encoding, config.weighted)


def train_on_rows(
    df: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> FitResult:
    """Train a model on all rows of a case-level DataFrame."""
    return train(count_patterns(df, config.spec), config)
