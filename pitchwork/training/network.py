"""The rating network (two ReLU layers and one output) and its optimizer, run on one block of rows inside a task."""

import math
from dataclasses import dataclass

import numpy as np

from pitchwork.errors import ModelError

WEIGHT_NAMES = ("w1", "b1", "w2", "b2", "w3", "b3")

# Rows are scored in fixed-shape tiles so that predictions are bitwise identical regardless of batching.
TILE_ROWS = 256

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-8

LayerSizes = tuple[int, int, int]


def weight_shapes(sizes: LayerSizes) -> list[tuple[int, ...]]:
    n_inputs, n_hidden1, n_hidden2 = sizes
    return [
        (n_hidden1, n_inputs),
        (n_hidden1,),
        (n_hidden2, n_hidden1),
        (n_hidden2,),
        (n_hidden2,),
        (),
    ]


def _apply_bias_relu(x: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """Add the biases and apply ReLU in place. ``np.maximum`` is several times faster with a zero array than with 0."""
    x += biases
    return np.maximum(x, np.zeros(x.shape, x.dtype), out=x)


class Network:
    """An MLP whose weights are views of the flat ``parameters`` vector, which is updated, averaged and serialized."""

    def __init__(self, sizes: LayerSizes, parameters: np.ndarray):
        self.sizes = tuple(sizes)
        self.parameters = parameters
        shapes = weight_shapes(sizes)
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        self.weights = [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def __reduce__(self):
        return type(self), (self.sizes, self.parameters)

    @classmethod
    def seeded(
        cls, sizes: LayerSizes, seed: int, target_mean: float, target_scale: float
    ) -> "Network":
        """Initialize a network with weights drawn uniformly from +/- 1 / sqrt(fan_in).

        The output layer is initialized to the target's mean and scale, so no epochs are spent learning them.
        """
        rng = np.random.default_rng(seed)
        shapes = weight_shapes(sizes)
        weights = [
            rng.uniform(-1, 1, shape) / math.sqrt(sizes[i // 2])
            for i, shape in enumerate(shapes[:-1])
        ]
        weights[-1] *= target_scale
        return cls(
            sizes,
            np.concatenate([*(weight.ravel() for weight in weights), [target_mean]]),
        )

    @classmethod
    def from_lists(cls, state_dict: dict) -> "Network":
        try:
            weights = [
                np.array(state_dict[name], dtype=np.float64) for name in WEIGHT_NAMES
            ]
            sizes = (weights[0].shape[1], len(weights[0]), len(weights[2]))
        except (KeyError, IndexError, TypeError, ValueError) as error:
            raise ModelError(
                "the stored weights are missing or are not matrices"
            ) from error
        if [weight.shape for weight in weights] != weight_shapes(sizes):
            raise ModelError("the stored layers do not fit each other")
        return cls(sizes, np.concatenate([weight.ravel() for weight in weights]))

    def to_lists(self) -> dict:
        return {
            name: weight.tolist() for name, weight in zip(WEIGHT_NAMES, self.weights)
        }

    def _hidden(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights[:4]
        hidden1 = _apply_bias_relu(features @ w1.T, b1)
        return hidden1, _apply_bias_relu(hidden1 @ w2.T, b2)

    def predict(self, features: np.ndarray) -> np.ndarray:
        w3, b3 = self.weights[4:]
        predictions = np.empty(len(features))
        tile = np.zeros((TILE_ROWS, self.sizes[0]))
        for start in range(0, len(features), TILE_ROWS):
            rows = features[start : start + TILE_ROWS]
            tile[: len(rows)] = rows
            predictions[start : start + TILE_ROWS] = (self._hidden(tile)[1] * w3).sum(
                axis=1
            )[: len(rows)] + b3
        return predictions

    def loss_and_gradient(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the sum of squared errors and its gradient. Sums, unlike means, are additive across blocks."""
        _, _, w2, _, w3, b3 = self.weights
        hidden1, hidden2 = self._hidden(features)
        errors = hidden2 @ w3 + b3 - targets
        delta3 = 2 * errors
        delta2 = delta3[:, None] * w3 * (hidden2 > 0)
        delta1 = delta2 @ w2 * (hidden1 > 0)
        ones = np.ones_like(delta3)
        layers = ((delta1, features), (delta2, hidden1), (delta3, hidden2))
        gradients = [
            grad
            for delta, inputs in layers
            for grad in (delta.T @ inputs, ones @ delta)
        ]
        return float(errors @ errors), np.concatenate(gradients, axis=None)


@dataclass
class Adam:
    """Bias-corrected Adam (Kingma and Ba, 2015)."""

    first_moment: np.ndarray
    second_moment: np.ndarray
    steps: int = 0

    @classmethod
    def at_rest(cls, network: Network) -> "Adam":
        return cls(np.zeros_like(network.parameters), np.zeros_like(network.parameters))

    def update(
        self, network: Network, gradient: np.ndarray, learning_rate: float
    ) -> None:
        self.steps += 1
        self.first_moment += (1 - FIRST_DECAY) * (gradient - self.first_moment)
        self.second_moment += (1 - SECOND_DECAY) * (
            gradient * gradient - self.second_moment
        )
        correction = math.sqrt(1 - SECOND_DECAY**self.steps)
        step_size = learning_rate * correction / (1 - FIRST_DECAY**self.steps)
        network.parameters -= (
            step_size
            * self.first_moment
            / (np.sqrt(self.second_moment) + EPSILON * correction)
        )
