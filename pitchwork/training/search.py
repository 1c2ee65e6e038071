"""Hyperparameter searches. All candidates in a stage are trained together, sharing each pass over the blocks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from pitchwork.errors import SettingsError, require_above, require_integer
from pitchwork.training.blocks import Blocks
from pitchwork.training.settings import Settings
from pitchwork.training.trainer import Trial, train

BATCH_SIZES = (64, 128, 256, 512, 1024)
EPOCH_CAPS = (30, 50)

# Learning rates within this relative tolerance are treated as equal.
LEARNING_RATE_TOLERANCE = 1e-9


class Candidate(NamedTuple):
    """A trial and its 1-based index in its population's search."""

    trial_index: int
    stage: str
    trial: Trial


Candidates = dict[str, list[Candidate]]


def select_best_candidate(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the lowest validation MAE, breaking ties by earliest trial."""
    return min(
        candidates,
        key=lambda candidate: (candidate.trial.best.val_mae, candidate.trial_index),
    )


def _run_stage(
    blocks: Blocks, candidates: Candidates, stage: str, grid: Sequence[Settings]
) -> None:
    trials = []
    for settings in grid:
        population_candidates = candidates.setdefault(settings.population, [])
        index = len(population_candidates) + 1
        trials.append(
            Trial.start(
                replace(
                    settings, experiment_name=f"{settings.population}_{stage}_{index}"
                ),
                blocks,
            )
        )
        population_candidates.append(Candidate(index, stage, trials[-1]))
    train(blocks, trials)


def _require_choices(name: str, values: Sequence[int]) -> None:
    for value in values:
        require_integer(f"each of {name}", value)
    if not 0 < len(values) == len(set(values)):
        raise SettingsError(
            f"{name} must be one or more different values, got {values!r}"
        )


@dataclass(frozen=True)
class RateSearch:
    """Search a coarse log-spaced grid, then a fine grid within a factor of ``refinement`` of the best coarse rate."""

    low: float = 0.0001
    high: float = 0.01
    coarse_trials: int = 7
    fine_trials: int = 5
    refinement: float = 3.0

    def __post_init__(self):
        require_above("low", self.low)
        require_above("high", self.high, self.low)
        require_above("refinement", self.refinement, 1)
        require_integer("coarse_trials", self.coarse_trials, minimum=2)
        require_integer("fine_trials", self.fine_trials, minimum=2)

    def coarse_rates(self) -> list[float]:
        return np.geomspace(self.low, self.high, self.coarse_trials).tolist()

    def fine_rates(self, best_rate: float) -> list[float]:
        """Return rates around ``best_rate`` within the search range, excluding those in the coarse grid."""
        bounds = np.clip(
            [best_rate / self.refinement, best_rate * self.refinement],
            self.low,
            self.high,
        )
        coarse = self.coarse_rates()
        rates = np.geomspace(*bounds, self.fine_trials).tolist()
        return [
            rate
            for rate in rates
            if not any(
                math.isclose(rate, other, rel_tol=LEARNING_RATE_TOLERANCE)
                for other in coarse
            )
        ]

    def run(self, blocks: Blocks, base_settings: Sequence[Settings]) -> Candidates:
        candidates: Candidates = {}
        coarse_grid = [
            replace(base, learning_rate=rate)
            for base in base_settings
            for rate in self.coarse_rates()
        ]
        _run_stage(blocks, candidates, "coarse", coarse_grid)
        best_rates = {
            population: select_best_candidate(group).trial.settings.learning_rate
            for population, group in candidates.items()
        }
        fine_grid = [
            replace(base, learning_rate=rate)
            for base in base_settings
            for rate in self.fine_rates(best_rates[base.population])
        ]
        _run_stage(blocks, candidates, "fine", fine_grid)
        return candidates


@dataclass(frozen=True)
class BatchSearch:
    """Grid search over batch sizes in ascending order, so that ties go to the smaller size."""

    batch_sizes: Sequence[int] = BATCH_SIZES

    def __post_init__(self):
        _require_choices("batch_sizes", self.batch_sizes)

    def run(self, blocks: Blocks, base_settings: Sequence[Settings]) -> Candidates:
        candidates: Candidates = {}
        grid = [
            replace(base, batch_size=size)
            for base in base_settings
            for size in sorted(self.batch_sizes)
        ]
        _run_stage(blocks, candidates, "batch", grid)
        return candidates


@dataclass(frozen=True)
class DurationSearch:
    """Grid search over epoch caps in ascending order, so that ties go to the shorter run."""

    epoch_caps: Sequence[int] = EPOCH_CAPS

    def __post_init__(self):
        _require_choices("epoch_caps", self.epoch_caps)

    def run(self, blocks: Blocks, base_settings: Sequence[Settings]) -> Candidates:
        candidates: Candidates = {}
        grid = [
            replace(base, epochs=cap)
            for base in base_settings
            for cap in sorted(self.epoch_caps)
        ]
        _run_stage(blocks, candidates, "duration", grid)
        return candidates
