"""Queries that prepare the cohort for modelling: encodings, splits, class weights and covariate tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardcast.models import encoding, selection
from wardcast.models.encoding import Encoding, Feature
from wardcast.operators import association, sampling
from wardcast.operators.cohort import select_cohort
from wardcast.operators.tallies import as_tally
from wardcast.plans.inputs import read_cases, read_cohort, read_cohort_tally
from wardcast.schema import AGE, CASE_ID, MUNICIPALITY, OUTCOME, SECTOR, STATE
from wardcast.sources.tables import read_table
from wardcast.spec import HOSPITALISATION

TOP_INDICATORS = 50


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cohort(spark, data_dir).select(CASE_ID, HOSPITALISATION.label())


def _run_feature_selection(
    spark: SparkSession, data_dir: str, numeric_test: selection.NumericTest
) -> DataFrame:
    screening = selection.FeatureScreening.run(
        read_cohort_tally(spark, data_dir), HOSPITALISATION, numeric_test=numeric_test
    )
    return screening.table(spark)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of numeric codes for the outcome and each categorical covariate."""
    return encoding.category_index(
        read_cohort_tally(spark, data_dir), (OUTCOME, *HOSPITALISATION.categorical)
    )


def sparse_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort row's one-hot indicators and age as the indices and values of a sparse vector."""
    cohort_df = read_cohort_tally(spark, data_dir)
    return cohort_df.select(
        CASE_ID,
        HOSPITALISATION.label(),
        *Encoding.learn(cohort_df, HOSPITALISATION).sparse(),
    )


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort row's label and its features, min-max scaled to [0, 1]."""
    cohort_df = read_cohort_tally(spark, data_dir)
    fitted_encoding = Encoding.learn(cohort_df, HOSPITALISATION, scaled=True)
    return cohort_df.select(
        CASE_ID, HOSPITALISATION.label(), fitted_encoding.dense().alias("features")
    )


def subject_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cohort's encoding to new subjects without refitting. Unseen values get their own code."""
    fitted_encoding = Encoding.learn(
        read_cohort_tally(spark, data_dir), HOSPITALISATION, scaled=True
    )
    return read_table(spark, data_dir, "test_subjects").select(
        "subject_id",
        fitted_encoding.codes().alias("codes"),
        fitted_encoding.count_unknown().alias("n_unknown"),
        expr(fitted_encoding.value_sql(Feature(AGE))).alias("edad_scaled"),
    )


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cohort randomly, assigning each row to the training set with 70% probability."""
    return sampling.with_split(
        _read_labels(spark, data_dir), sampling.is_training_random()
    )


def keyed_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cohort 70/30 by case id, so that assignments are stable across runs and as data grows."""
    return sampling.with_split(
        _read_labels(spark, data_dir), sampling.is_training_by_key(CASE_ID)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the cohort rows so that hospitalised and non-hospitalised cases have equal total weight."""
    return sampling.with_class_weights(_read_labels(spark, data_dir))


def chisq_variable_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each covariate and hospitalisation."""
    return association.run_chi_square_tests(
        read_cohort_tally(spark, data_dir), HOSPITALISATION.covariates
    )


def chisq_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encoded features associated with hospitalisation, using chi-square at a false-positive rate of 0.05."""
    return _run_feature_selection(spark, data_dir, selection.CHI_SQUARE).drop(
        "test", "p_value"
    )


def anova_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature selection with ANOVA for age, so that its effect is not diluted over about 100 categories."""
    return _run_feature_selection(spark, data_dir, selection.ANOVA)


def chisq_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 indicators most associated with hospitalisation, including locations and providers as candidates."""
    candidate_cols = (*HOSPITALISATION.categorical, SECTOR, STATE, MUNICIPALITY)
    return association.select_top_indicators(
        as_tally(select_cohort(read_cases(spark, data_dir))),
        candidate_cols,
        TOP_INDICATORS,
    )


def age_anova_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean age differs between hospitalised and non-hospitalised positive cases."""
    return association.build_anova_table(read_cohort_tally(spark, data_dir), AGE)
