"""Error-analysis queries on the stored ``predictions`` of past runs.

Only valid predictions are included: those with a known population, a player ID and finite values.
Rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchwork.domain import PREDICTION_VALUES, RECORD_KEY
from pitchwork.jobs import run_archive
from pitchwork.operators import associations, error_analysis
from pitchwork.operators.skew import compute_key_sizes, spread
from pitchwork.plans import inputs
from pitchwork.sources.tables import read_table


def _load_predictions_and_players(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Load the valid predictions (population, record key and ``columns`` only) and the player records."""
    predictions, players = inputs.tables(spark, data_dir, "predictions", "players")
    return (
        error_analysis.filter_valid_predictions(predictions).select(
            "population", *RECORD_KEY, *columns
        ),
        players,
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for each run and population."""
    return error_analysis.regression_metrics(inputs.valid(spark, data_dir))


def error_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute under- and overprediction counts and rates for each run and population."""
    return error_analysis.error_direction(inputs.valid(spark, data_dir))


def rating_band_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by actual rating band and flag bands with a small sample size."""
    return error_analysis.band_errors(inputs.valid(spark, data_dir))


def largest_errors(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the predictions with the largest absolute errors for each run and population."""
    return error_analysis.largest_errors(inputs.valid(spark, data_dir), limit=limit)


def largest_errors_with_attributes(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the largest errors with each player's age, height and weight, omitting player identifiers."""
    valid_predictions, players = _load_predictions_and_players(
        spark, data_dir, "run_id", *PREDICTION_VALUES
    )
    enriched = error_analysis.join_player_attributes(
        valid_predictions, players, *error_analysis.PHYSICAL_ATTRIBUTES
    )
    return error_analysis.anonymous_largest_errors(enriched, limit=limit)


def feature_error_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation of each raw feature with the signed and absolute error, per run."""
    valid_predictions, players = _load_predictions_and_players(
        spark, data_dir, "run_id", "error", "absolute_error"
    )
    group_keys = error_analysis.RUN_POPULATION_KEYS
    group_sizes, record_key_sizes = compute_key_sizes(
        valid_predictions, counted=group_keys, estimated=RECORD_KEY
    )
    join_features = associations.make_feature_joiner(players, record_key_sizes)
    return associations.rank_correlations(
        spread(valid_predictions, *group_keys), group_keys, join_features, group_sizes
    )


def approx_feature_error_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman correlations pooled over all runs to within 0.01, without sorting the rows."""
    valid_predictions, players = _load_predictions_and_players(
        spark, data_dir, "error", "absolute_error"
    )
    return associations.approximate_rank_correlations(
        associations.join_features(
            spread(valid_predictions, *valid_predictions.columns), players
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate central and tail error quantiles for each run and population."""
    return error_analysis.error_quantiles(inputs.valid(spark, data_dir))


def errors_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by game version and primary position across all runs."""
    return error_analysis.errors_by_position(
        *_load_predictions_and_players(spark, data_dir, "error")
    )


def player_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors per player across runs and flag consistent under- or overprediction."""
    return error_analysis.player_error_profile(inputs.valid(spark, data_dir))


def compare_rerun_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check record by record whether each rerun reproduces the predictions of its reference run."""
    return error_analysis.compare_reruns(
        read_table(spark, data_dir, "eval_runs"), inputs.valid(spark, data_dir)
    )


def publish_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid predictions as CSV, quarantine invalid rows, and return the published rows as read back."""
    return run_archive.publish(
        read_table(spark, data_dir, "predictions"), inputs.output(spark, output_dir)
    )
