"""JSON model checkpoints containing all the state needed to run inference or resume training.

A checkpoint is a folder of numbered versions, and loading reads the latest. A version is published only once it is
fully written, so partial writes are never loaded. Weights and optimizer moments are Base64-encoded little-endian
doubles. Nothing is pickled, so loading never executes code from the file.
"""

import base64
import json
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, fields, replace

import numpy as np
from pyspark.sql import SparkSession

from pitchwork.domain import CHECKPOINT_VERSION, GROUP, MODEL_CLASS, TARGET
from pitchwork.errors import ModelError
from pitchwork.operators.checkpoint_saves import SAVE_FIELDS, validate_checkpoints
from pitchwork.operators.preprocessing import FeatureState
from pitchwork.operators.scoring import Model
from pitchwork.operators.splitting import SplitRule
from pitchwork.sources.files import VersionedFolder, read_text
from pitchwork.sources.tables import create_local_table
from pitchwork.training.network import Adam, Network
from pitchwork.training.settings import Settings
from pitchwork.training.trainer import Epoch, Trial


@dataclass(frozen=True)
class Checkpoint:
    """A trial with the preprocessing state, split rule and shard count used to train it."""

    trial: Trial
    state: FeatureState
    rule: SplitRule
    shards: int

    @property
    def model(self) -> Model:
        """The model built from the preprocessing state and the best epoch's weights."""
        return Model(self.state, self.trial.best_network)

    @property
    def configuration(self) -> dict:
        """The trial settings in the format used by result documents."""
        return {
            **asdict(self.trial.settings),
            "device": "cpu",
            "num_workers": self.shards,
        }


def checkpoint_path(models_dir: str, experiment_name: str) -> str:
    return f"{models_dir}/{experiment_name}.ckpt"


def model_metadata(model: Model) -> dict:
    """Return the metadata needed to validate a model before using its weights."""
    sizes = dict(
        zip(("input_size", "hidden_size1", "hidden_size2"), model.network.sizes)
    )
    return {
        "checkpoint_schema_version": CHECKPOINT_VERSION,
        "population": model.state.population,
        "model_class": MODEL_CLASS,
        "model_config": {"model_class": MODEL_CLASS, **sizes},
        "input_features": sizes["input_size"],
        "input_feature_count": sizes["input_size"],
        "feature_names": model.state.feature_names,
        "target_col": TARGET,
        "group_col": GROUP,
        "preprocessing_schema_version": model.state.schema_version,
    }


def has_checkpoint(spark: SparkSession, path: str) -> bool:
    return bool(VersionedFolder(spark, path).newest_first())


def load_checkpoint(spark: SparkSession, path: str) -> Checkpoint:
    """Load the latest checkpoint version, validating it with the same rules as the checkpoint save log."""
    version_paths = VersionedFolder(spark, path).newest_first()
    if not version_paths:
        raise ModelError(f"no complete checkpoint at {path}")
    try:
        payload = json.loads(read_text(spark, version_paths[0]))
        _validate_checkpoint(spark, path, payload)
        return _deserialise(payload)
    except (KeyError, TypeError, ValueError) as error:
        raise ModelError(f"the checkpoint at {path} is damaged: {error!r}") from error


class CheckpointWriter:
    """Write checkpoints asynchronously while the next epoch trains. Exiting the context waits for pending writes."""

    def __init__(self, spark: SparkSession, models_dir: str):
        self._spark = spark
        self._models_dir = models_dir
        self._pool = ThreadPoolExecutor()
        self._folders: dict[str, VersionedFolder] = {}
        self._pending: dict[str, Future] = {}

    def __enter__(self) -> "CheckpointWriter":
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown()
        for future in self._pending.values():
            future.result()

    def save(self, checkpoint: Checkpoint) -> None:
        path = checkpoint_path(
            self._models_dir, checkpoint.trial.settings.experiment_name
        )
        if path in self._pending:
            self._pending[path].result()
        folder = self._folders.setdefault(path, VersionedFolder(self._spark, path))
        snapshot = replace(checkpoint, trial=replace(checkpoint.trial))
        self._pending[path] = self._pool.submit(self._write, folder, snapshot)

    @staticmethod
    def _write(folder: VersionedFolder, checkpoint: Checkpoint) -> None:
        folder.add_text(_serialise(checkpoint))
        folder.prune(keep=1)


def _encode_vector(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<f8").tobytes()).decode("ascii")


def _decode_vector(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text, validate=True), "<f8").astype(
        np.float64
    )


def _serialise(checkpoint: Checkpoint) -> str:
    trial = checkpoint.trial
    input_size, hidden_size1, hidden_size2 = trial.network.sizes
    payload = {
        "metadata": {
            **model_metadata(checkpoint.model),
            "experiment_config": checkpoint.configuration,
            "preprocessing_state": asdict(checkpoint.state),
        },
        "layer_shapes": [
            [hidden_size1, input_size],
            [hidden_size2, hidden_size1],
            [1, hidden_size2],
        ],
        "optimizer_steps": trial.optimizer.steps,
        "best_epoch": trial.best.epoch,
        "best_val_mae": trial.best.val_mae,
        "split_rule": asdict(checkpoint.rule),
        "training_seconds": trial.seconds,
        "history": [epoch._asdict() for epoch in trial.history],
        "best_weights": _encode_vector(trial.best_network.parameters),
        "last_weights": _encode_vector(trial.network.parameters),
        "optimizer_moments": [
            _encode_vector(trial.optimizer.first_moment),
            _encode_vector(trial.optimizer.second_moment),
        ],
    }
    return json.dumps(payload, allow_nan=False)


def _validate_checkpoint(spark: SparkSession, path: str, payload: dict) -> None:
    checkpoint_df = create_local_table(
        spark,
        [payload],
        ", ".join(f"{name} {data_type}" for name, data_type in SAVE_FIELDS.items()),
    )
    verdict, missing_fields = (
        validate_checkpoints(checkpoint_df).select("verdict", "missing_fields").first()
    )
    if verdict != "ok":
        raise ModelError(
            f"the checkpoint at {path} is refused as {verdict}"
            + (f": {missing_fields}" if missing_fields else "")
        )


def _deserialise(payload: dict) -> Checkpoint:
    configuration = payload["metadata"]["experiment_config"]
    (hidden_size1, input_size), (hidden_size2, _), _ = payload["layer_shapes"]
    trial = Trial(
        settings=Settings(
            **{field.name: configuration[field.name] for field in fields(Settings)}
        ),
        network=Network(
            (input_size, hidden_size1, hidden_size2),
            _decode_vector(payload["last_weights"]),
        ),
        optimizer=Adam(
            *map(_decode_vector, payload["optimizer_moments"]),
            payload["optimizer_steps"],
        ),
        best_network=Network(
            (input_size, hidden_size1, hidden_size2),
            _decode_vector(payload["best_weights"]),
        ),
        history=[Epoch(**epoch) for epoch in payload["history"]],
        seconds=payload["training_seconds"],
    )
    state = FeatureState(**payload["metadata"]["preprocessing_state"])
    return Checkpoint(
        trial, state, SplitRule(**payload["split_rule"]), configuration["num_workers"]
    )
