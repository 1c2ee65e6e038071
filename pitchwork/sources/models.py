"""Read and write models and preprocessing states.

Models are loaded from a Parquet table with one row per stage and population, or from a folder of checkpoints.
"""

from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from pitchwork.domain import POPULATIONS
from pitchwork.errors import ModelError
from pitchwork.operators.preprocessing import (
    FeatureState,
    ScalerStates,
    states_from_table,
)
from pitchwork.operators.scoring import Model, Models
from pitchwork.sources.checkpoints import (
    Checkpoint,
    checkpoint_path,
    has_checkpoint,
    load_checkpoint,
)
from pitchwork.sources.tables import create_local_table, read_parquet, write_table
from pitchwork.training.network import Network

MODEL_TABLE_SCHEMA = """
    model_name string, stage string, population string, schema_version int, feature_names array<string>,
    fills array<double>, means array<double>, scales array<double>,
    w1 array<array<double>>, b1 array<double>, w2 array<array<double>>, b2 array<double>, w3 array<double>, b3 double
"""
STATE_TABLE_SCHEMA = """
    population string, feature string, feature_index int, fill double, mean double, scale double, schema_version int
"""


@dataclass(frozen=True)
class StoredModel(Model):
    """A model and its source path. Training metadata is only available for models loaded from a checkpoint."""

    path: str
    checkpoint: Checkpoint | None = None


def load_models(spark: SparkSession, path: str, stage: str) -> dict[str, StoredModel]:
    """Load each population's model for ``stage``, validating its version, population, features and shapes."""
    checkpoint_paths = {
        population: checkpoint_path(path, f"{population}_{stage}")
        for population in POPULATIONS
    }
    if any(
        has_checkpoint(spark, model_path) for model_path in checkpoint_paths.values()
    ):
        return {
            population: _from_checkpoint(spark, model_path, population)
            for population, model_path in checkpoint_paths.items()
        }

    rows = (
        read_parquet(spark, path)
        .filter(col("stage") == stage)
        .take(len(POPULATIONS) + 1)
    )
    found = [row.population for row in rows]
    if len(found) != len(POPULATIONS) or set(found) != set(POPULATIONS):
        raise ModelError(
            f"{path} must hold one {stage!r} model for each of {POPULATIONS}, found {found}"
        )
    return {
        row.population: _from_row(row.asDict(), path)
        for row in sorted(rows, key=lambda row: row.population)
    }


def load_histories(
    spark: SparkSession, path: str, models_path: str, stage: str
) -> dict[str, Row]:
    """Load the history row at ``path`` for each ``stage`` model in ``models_path``, keyed by population."""
    models_df = read_parquet(spark, models_path).filter(col("stage") == stage)
    return {
        row.population: row
        for row in read_parquet(spark, path)
        .join(models_df, "model_name", "left_semi")
        .collect()
    }


def write_models(spark: SparkSession, path: str, stage: str, models: Models) -> None:
    """Write models to a standalone table that :func:`load_models` can read with the same ``stage``."""
    rows = [
        {
            "model_name": f"{population}_{stage}",
            "stage": stage,
            **asdict(model.state),
            **model.network.to_lists(),
        }
        for population, model in models.items()
    ]
    write_table(create_local_table(spark, rows, MODEL_TABLE_SCHEMA).coalesce(1), path)


def write_states(spark: SparkSession, path: str, states: ScalerStates) -> DataFrame:
    """Write fitted states with one row per population and feature, and return the written table."""
    rows = []
    for state in states.values():
        for index, feature in enumerate(state.feature_names):
            stats = {
                "fill": state.fills[index],
                "mean": state.means[index],
                "scale": state.scales[index],
            }
            rows.append(
                asdict(state) | stats | {"feature": feature, "feature_index": index + 1}
            )
    return write_table(
        create_local_table(spark, rows, STATE_TABLE_SCHEMA).coalesce(1), path
    )


def load_states(spark: SparkSession, path: str) -> dict[str, FeatureState]:
    """Load preprocessing states, failing on a schema version mismatch."""
    return states_from_table(read_parquet(spark, path))


def _from_row(row: dict, path: str) -> StoredModel:
    state = FeatureState(
        **{field.name: row[field.name] for field in fields(FeatureState)}
    )
    return StoredModel(state, Network.from_lists(row), path)


def _from_checkpoint(spark: SparkSession, path: str, population: str) -> StoredModel:
    checkpoint = load_checkpoint(spark, path)
    if checkpoint.state.population != population:
        raise ModelError(
            f"{path} holds a model for {checkpoint.state.population}, not {population}"
        )
    return StoredModel(
        checkpoint.state, checkpoint.trial.best_network, path, checkpoint
    )
