"""Full-batch training: every update uses the exact gradient over all training rows."""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np

from pitchwork.errors import TrainingError
from pitchwork.training.blocks import Block, Blocks
from pitchwork.training.network import Adam, Network
from pitchwork.training.trainer import error_sums, validation_metrics

# Rows per matrix multiplication, which bounds the memory used by hidden activations.
CHUNK_ROWS = 1024


class Update(NamedTuple):
    """The training loss before an update, and the validation errors and weights after it."""

    epoch: int
    train_loss: float
    val_mae: float | None
    val_rmse: float | None
    network: Network


def train_full_batch(
    blocks: Blocks, networks: Mapping[str, Network], epochs: int, learning_rate: float
) -> dict[str, list[Update]]:
    """Run one Adam update per epoch on the mean squared error of each population that has training rows.

    Each pass computes the training gradient and the validation errors using the same weights.
    """
    current_networks = {
        population: net
        for population, net in networks.items()
        if (population, "train") in blocks.sizes
    }
    optimizers = {
        population: Adam.at_rest(network)
        for population, network in current_networks.items()
    }
    updates: dict[str, list[Update]] = {
        population: [] for population in current_networks
    }
    sums = blocks.total(partial(_compute_gradient_and_errors, current_networks))
    for epoch in range(1, epochs + 1):
        losses = {}
        for population, network in current_networks.items():
            means = sums[f"train/{population}"] / blocks.sizes[population, "train"].rows
            losses[population] = float(means[0])
            if not math.isfinite(means[0]):
                raise TrainingError(
                    f"{population}: the loss of epoch {epoch} is not finite"
                )
            current_networks[population] = Network(
                network.sizes, network.parameters.copy()
            )
            optimizers[population].update(
                current_networks[population], means[1:], learning_rate
            )
        sums = blocks.total(partial(_compute_gradient_and_errors, current_networks))
        for population, network in current_networks.items():
            val_stats = blocks.sizes.get((population, "val"))
            mae, rmse = (
                validation_metrics(sums[f"val/{population}"], val_stats)[1:3]
                if val_stats
                else (None, None)
            )
            updates[population].append(
                Update(epoch, losses[population], mae, rmse, network)
            )
    return updates


def _compute_gradient_and_errors(
    networks: Mapping[str, Network], block: Block
) -> Iterator[tuple[str, np.ndarray]]:
    network = networks.get(block.population)
    if network and block.split == "val":
        yield f"val/{block.population}", error_sums(network, block)
    elif network:
        chunks = (
            slice(start, start + CHUNK_ROWS)
            for start in range(0, len(block.targets), CHUNK_ROWS)
        )
        partials = (
            np.hstack(
                network.loss_and_gradient(block.features[chunk], block.targets[chunk])
            )
            for chunk in chunks
        )
        yield f"train/{block.population}", sum(partials)
