"""Mini-batch training of many trials at once, with early stopping on validation MAE.

In each epoch, every shard starts from the same weights and trains on its own rows in batches of ``batch_size``,
regardless of dataset size. The shards' weights and optimizer moments are then averaged, weighted by row count
(Zinkevich et al., 2010; Stich, 2019). One Spark job does this for all trials of all populations, and validates the
previous epoch's weights in the same pass.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row

from pitchwork.errors import TrainingError
from pitchwork.training.blocks import Block, Blocks
from pitchwork.training.network import Adam, Network
from pitchwork.training.settings import Settings


class Epoch(NamedTuple):
    """An epoch's sample-weighted training loss and its end-of-epoch metrics on the full validation split."""

    epoch: int
    train_loss: float
    val_loss: float
    val_mae: float
    val_rmse: float
    val_r2: float


@dataclass
class Trial:
    """The full state of one training run, sufficient to use its best model or resume training.

    ``seconds`` is the task time spent training and validating this trial, summed over its shards.
    """

    settings: Settings
    network: Network
    optimizer: Adam
    best_network: Network | None = None
    history: list[Epoch] = field(default_factory=list)
    seconds: float = 0.0

    @classmethod
    def start(cls, settings: Settings, blocks: Blocks) -> "Trial":
        stats = blocks.sizes[settings.population, "train"]
        # Round for reproducibility: the last digits of these aggregates depend on how Spark partitioned the rows.
        mean = round(stats.target_mean, 3)
        std = round(math.sqrt(stats.squared_deviations / stats.rows), 3)
        network = Network.seeded(
            settings.layer_sizes, settings.random_state, mean, std or 1.0
        )
        return cls(settings, network, Adam.at_rest(network))

    @property
    def epochs_completed(self) -> int:
        return len(self.history)

    @property
    def best(self) -> Epoch:
        """The metrics of the first epoch with the lowest validation MAE."""
        return min(self.history, key=lambda metrics: metrics.val_mae)

    @property
    def stopped_early(self) -> bool:
        if self.settings.patience is None or not self.history:
            return False
        return self.epochs_completed - self.best.epoch >= max(self.settings.patience, 1)

    def record(self, metrics: Epoch, network: Network, optimizer: Adam) -> None:
        if not all(map(math.isfinite, metrics)):
            raise TrainingError(
                f"{self.settings.experiment_name}: the loss of epoch {metrics.epoch} is not finite"
            )
        self.network, self.optimizer, self.history = (
            network,
            optimizer,
            [*self.history, metrics],
        )
        if self.best is metrics:
            self.best_network = network


class _TrialState(NamedTuple):
    """A trial's state after ``epoch``. Its weights are pending validation if ``train_loss`` is set."""

    settings: Settings
    epoch: int
    last_epoch: int
    train_rows: int
    network: Network
    optimizer: Adam
    train_loss: float | None = None


def train(
    blocks: Blocks,
    trials: Sequence[Trial],
    on_epoch_end: Callable[[Trial], None] | None = None,
    pause_after: int | None = None,
) -> None:
    """Train ``trials`` in place until each stops early, reaches its epoch cap, or completes epoch ``pause_after``."""
    states = {}
    for trial_id, trial in enumerate(trials):
        last_epoch = min(trial.settings.epochs, pause_after or trial.settings.epochs)
        if trial.epochs_completed < last_epoch and not trial.stopped_early:
            train_rows = blocks.sizes[trial.settings.population, "train"].rows
            states[trial_id] = _TrialState(
                trial.settings,
                trial.epochs_completed,
                last_epoch,
                train_rows,
                trial.network,
                trial.optimizer,
            )

    while states:
        sums = blocks.total(partial(_process_block, states))
        next_states = {}
        for trial_id, state in states.items():
            trial = trials[trial_id]
            trial.seconds += float(sums[f"seconds/{trial_id}"][0])
            if state.train_loss is not None:
                metrics = validation_metrics(
                    sums[f"val/{trial_id}"],
                    blocks.sizes[trial.settings.population, "val"],
                )
                trial.record(
                    Epoch(state.epoch, state.train_loss, *metrics),
                    state.network,
                    state.optimizer,
                )
                if on_epoch_end:
                    on_epoch_end(trial)
            if state.epoch < state.last_epoch and not trial.stopped_early:
                next_states[trial_id] = _average_shard_states(
                    state, sums[f"train/{trial_id}"]
                )
        states = next_states


def error_sums(network: Network, block: Block) -> np.ndarray:
    """Return the sums of absolute and squared errors over a block."""
    errors = network.predict(block.features) - block.targets
    return np.array([np.abs(errors).sum(), np.square(errors).sum()])


def validation_metrics(
    sums: np.ndarray, stats: Row
) -> tuple[float, float, float, float]:
    """Compute loss, MAE, RMSE and R2 for a whole split from its aggregated :func:`error_sums`."""
    sae, sse = sums.tolist()
    r2 = (
        1 - sse / stats.squared_deviations
        if stats.squared_deviations
        else float(sse == 0)
    )
    return sse / stats.rows, sae / stats.rows, math.sqrt(sse / stats.rows), r2


def _process_block(
    positions: dict[int, _TrialState], block: Block
) -> Iterator[tuple[str, np.ndarray]]:
    for trial_id, state in positions.items():
        if state.settings.population != block.population:
            continue
        start_time = time.perf_counter()
        if block.split == "val" and state.train_loss is not None:
            yield f"val/{trial_id}", error_sums(state.network, block)
        if block.split == "train" and state.epoch < state.last_epoch:
            yield f"train/{trial_id}", _train_shard(state, block)
        yield f"seconds/{trial_id}", np.array([time.perf_counter() - start_time])


def _train_shard(state: _TrialState, block: Block) -> np.ndarray:
    """Train on a shard for one epoch in shuffled order.

    Returns the mean loss, step count, weights and optimizer moments, each multiplied by the shard's row count.
    """
    settings = state.settings
    n_rows = len(block.targets)
    network = Network(
        state.network.sizes, _to_single_precision(state.network.parameters)
    )
    moments = (state.optimizer.first_moment, state.optimizer.second_moment)
    optimizer = Adam(*map(_to_single_precision, moments), state.optimizer.steps)

    indices = np.random.default_rng(
        [settings.random_state, state.epoch, block.shard]
    ).permutation(n_rows)
    total_loss = 0.0
    for start in range(0, n_rows, settings.batch_size):
        batch = indices[start : start + settings.batch_size]
        loss, gradient = network.loss_and_gradient(
            block.features.take(batch, axis=0), block.targets.take(batch)
        )
        optimizer.update(network, gradient / len(batch), settings.learning_rate)
        total_loss += loss
    state_vectors = (
        network.parameters,
        optimizer.first_moment,
        optimizer.second_moment,
    )
    return n_rows * np.concatenate(
        [[total_loss / n_rows, optimizer.steps], *state_vectors]
    )


def _to_single_precision(vector: np.ndarray) -> np.ndarray:
    """Cast to float32, flushing tiny values to zero.

    The moments of inactive units decay towards subnormal numbers, which are slow on CPUs.
    """
    return np.where(np.abs(vector) < 1e-30, 0, vector).astype(np.float32)


def _average_shard_states(state: _TrialState, weighted_sums: np.ndarray) -> _TrialState:
    means = weighted_sums / state.train_rows
    parameters, first_moment, second_moment = np.split(means[2:], 3)
    return state._replace(
        epoch=state.epoch + 1,
        network=Network(state.network.sizes, parameters),
        optimizer=Adam(first_moment, second_moment, round(means[1])),
        train_loss=float(means[0]),
    )
