"""Batch inference with stored models on labelled or unlabelled records."""

from pyspark.sql import DataFrame

from pitchwork.domain import ALL_FEATURES, RECORD_KEY, TARGET
from pitchwork.errors import require_columns
from pitchwork.functions.players import SCORING_REJECT_REASON
from pitchwork.operators.populations import get_invalid_records, filter_scorable_records
from pitchwork.operators.preprocessing import apply_preprocessing
from pitchwork.operators.scoring import Models, prediction
from pitchwork.session import run_concurrently
from pitchwork.sources.models import load_models
from pitchwork.sources.run_folders import QUARANTINE_FOLDER
from pitchwork.sources.tables import write_table


def transform(
    players: DataFrame, models_path: str, output_dir: str, stage: str = "final"
) -> DataFrame:
    """Scale features with the stored preprocessing state. Records that cannot be encoded go to ``quarantine``."""
    models = _load_and_quarantine(players, models_path, output_dir, stage)
    return apply_preprocessing(
        players, {population: model.state for population, model in models.items()}
    )


def score(
    players: DataFrame, models_path: str, output_dir: str, stage: str = "final"
) -> DataFrame:
    """Predict the rating of each record. Records that cannot be encoded go to ``quarantine``."""
    models = _load_and_quarantine(players, models_path, output_dir, stage)
    passthrough_columns = [
        name for name in (*RECORD_KEY, TARGET) if name in players.columns
    ]
    return filter_scorable_records(players).select(
        "population",
        *passthrough_columns,
        prediction(models).alias("predicted_overall"),
    )


def _load_and_quarantine(
    players: DataFrame, models_path: str, output_dir: str, stage: str
) -> Models:
    require_columns(players, ALL_FEATURES)
    models, _ = run_concurrently(
        players.sparkSession,
        lambda: load_models(players.sparkSession, models_path, stage),
        lambda: write_table(
            get_invalid_records(players, SCORING_REJECT_REASON),
            f"{output_dir}/{QUARANTINE_FOLDER}",
        ),
    )
    return models
