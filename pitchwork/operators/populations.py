"""Label player records as goalkeeper or outfield, and separate valid records from invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchwork.domain import (
    ALL_FEATURES,
    FOOT,
    GROUP,
    NUMERIC_FEATURES,
    POPULATIONS,
    RECORD_KEY,
    TARGET,
)
from pitchwork.errors import require_columns
from pitchwork.functions.players import (
    GOALKEEPER_CONDITIONS,
    SCORING_REJECT_REASON,
    TARGET_MISSING,
    TRAINING_REJECT_REASON,
    feature_array,
    population_label,
)
from pitchwork.functions.sql import all_of, aliased_columns

MODEL_COLUMNS = (*RECORD_KEY, *GOALKEEPER_CONDITIONS, TARGET, *ALL_FEATURES)


def with_population(players: DataFrame) -> DataFrame:
    """Label every record as goalkeeper or outfield."""
    return players.withColumn("population", expr(population_label(players.columns)))


def filter_usable_records(players: DataFrame) -> DataFrame:
    """Return records that are valid for training or evaluation, labelled with their population."""
    return with_population(players).filter(f"{TRAINING_REJECT_REASON} IS NULL")


def filter_scorable_records(players: DataFrame) -> DataFrame:
    """Return records that are valid for scoring, labelled with their population. The target is ignored."""
    require_columns(players, ALL_FEATURES)
    return with_population(players).filter(f"{SCORING_REJECT_REASON} IS NULL")


def get_invalid_rows(df: DataFrame, reason_expr: str) -> DataFrame:
    """Return the invalid rows to quarantine, with the rejection reason in ``reason``."""
    return df.withColumn("reason", expr(reason_expr)).filter("reason IS NOT NULL")


def get_invalid_records(players: DataFrame, reason_expr: str) -> DataFrame:
    """Return invalid player records, pruned to the lineage and model columns so that no others are scanned."""
    selected_columns = [
        name
        for name in players.columns
        if name in (*MODEL_COLUMNS, "file_name", "line_no")
    ]
    return get_invalid_rows(players.selectExpr(*selected_columns), reason_expr)


def select_features(players: DataFrame) -> DataFrame:
    """Select the record key, target and population-specific raw features of records that have a target."""
    require_columns(players, [*RECORD_KEY, TARGET, *ALL_FEATURES])
    records_with_target = with_population(players).filter(f"NOT {TARGET_MISSING}")
    features = aliased_columns(numeric_features=feature_array(NUMERIC_FEATURES))
    return records_with_target.select(
        "population", *RECORD_KEY, TARGET, FOOT, *features
    )


def cross_population_players(players: DataFrame) -> DataFrame:
    """Return players that appear in both populations, with their row count and game version range in each."""
    counts, version_bounds = {}, {}
    for population in POPULATIONS:
        version = f"if(population = '{population}', game_version, NULL)"
        counts[f"{population}_rows"] = f"count_if(population = '{population}')"
        version_bounds[f"first_{population}_version"] = f"min({version})"
        version_bounds[f"last_{population}_version"] = f"max({version})"
    per_player = (
        with_population(players)
        .groupBy(GROUP)
        .agg(*aliased_columns(**counts, **version_bounds))
    )
    return per_player.filter(all_of(f"{count} > 0" for count in counts))
