"""Queries that audit the raw ``players`` table."""

from pyspark.sql import DataFrame, SparkSession

from pitchwork.domain import RECORD_KEY, TARGET
from pitchwork.jobs import audit
from pitchwork.operators import populations, profiling, redundancy, validation
from pitchwork.plans import inputs
from pitchwork.session import checkpointed
from pitchwork.sources.tables import create_local_table

_PROFILE_SCHEMA = """
    total_rows bigint, total_columns int, numeric_columns int, categorical_columns int, duplicate_rows bigint,
    unique_players bigint, target_missing bigint, target_min double, target_max double, target_mean double,
    target_median double, target_std double
"""


def profile_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit report and return its summary: size, column types, duplicates, players and target statistics."""
    report = audit.profile(
        inputs.load_player_dataset(spark, data_dir), inputs.output(spark, output_dir)
    )
    target_stats = {
        f"target_{name}": value for name, value in report["target_analysis"].items()
    }
    return create_local_table(
        spark, [report["integrity"] | target_stats], _PROFILE_SCHEMA
    )


def validate_dataset(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report duplicates, missing values, target issues and the quality gate result before training."""
    dataset = inputs.load_player_dataset(spark, data_dir)
    summary_df = validation.validation_summary(dataset.rows, dataset.identity)
    if strict:
        summary_df = checkpointed(summary_df)
        validation.raise_if_invalid(summary_df.first())
    return summary_df


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, missing count, missing percentage and missingness tier."""
    return profiling.column_missingness(inputs.players(spark, data_dir))


def missingness_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by population and edition, flagging columns that are missing for an entire segment."""
    return profiling.gaps_by_segment(inputs.players(spark, data_dir))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the overall rating with ten equal-width bins."""
    return profiling.target_distribution(inputs.players(spark, data_dir))


def records_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of records per player. Players can have several, so splits must group by player."""
    return profiling.records_per_player(inputs.players(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that occur more than once, so that the duplicate count can be traced to its records."""
    return profiling.find_duplicate_groups(
        inputs.players(spark, data_dir), [*RECORD_KEY, "long_name", TARGET]
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and infinite counts and exact statistics for each population's numeric features and target."""
    return profiling.feature_statistics(inputs.players(spark, data_dir))


def unexpected_categories(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the ``preferred_foot`` values that the encoder would reject. With ``strict``, raise if any exist."""
    return validation.find_unknown_foot_values(inputs.players(spark, data_dir), strict)


def target_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's target correlation and whether it is a model feature, to detect target leakage."""
    return profiling.target_correlations(inputs.players(spark, data_dir))


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each unused numeric column's redundancy as the variance explained by the features (R-squared)."""
    return redundancy.compute_redundancy_r2(inputs.players(spark, data_dir))


def cross_population_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with records in both populations, who may be assigned to a different split in each."""
    return populations.cross_population_players(inputs.players(spark, data_dir))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and medians of every column in a single scan, for very large tables."""
    return profiling.approximate_profile(inputs.players(spark, data_dir))
