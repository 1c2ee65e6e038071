"""Queries that split the ``players`` table and fit its preprocessing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchwork.functions.players import TARGET_MISSING
from pitchwork.jobs import preparation
from pitchwork.operators import populations, preprocessing, splitting
from pitchwork.operators.splitting import SplitRule
from pitchwork.plans import inputs

log = logging.getLogger(__name__)


def select_population_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population, key, target and population-specific raw features of each record with a target."""
    players_df = inputs.players(spark, data_dir)
    features_df = populations.select_features(players_df)
    log.info(
        "%d rows dropped for a missing target",
        players_df.filter(TARGET_MISSING).count(),
    )
    return features_df


def group_split(
    spark: SparkSession, data_dir: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Deterministically assign each population's players to train, validation and test in exact proportions."""
    return splitting.assign_groups(inputs.players(spark, data_dir), rule)


def stable_group_split(
    spark: SparkSession, data_dir: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Assign players to splits in approximate proportions, keeping assignments stable when data is added."""
    return splitting.assign_groups(inputs.players(spark, data_dir), rule, stable=True)


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and player counts per split, plus dropped rows, so that every raw row is accounted for."""
    return splitting.split_statistics(inputs.players(spark, data_dir))


def split_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure player leakage for the grouped split, which should have none, and for a split by edition."""
    return splitting.audit_leakage(inputs.players(spark, data_dir))


def fit_preprocessing_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit imputation values, means and scales on the training set, write them, and read them back."""
    return preparation.fit_state(
        inputs.players(spark, data_dir), inputs.output(spark, output_dir)
    )


def preprocess_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, encode, scale and write the train, validation and test sets, using only training set statistics."""
    return preparation.preprocess(
        inputs.players(spark, data_dir), inputs.output(spark, output_dir)
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate training set medians, for features whose cardinality is too high for exact value counts."""
    return preprocessing.approximate_fill_values(
        splitting.split_records(inputs.players(spark, data_dir))
    )
