"""Training run settings, with baseline and tuned presets."""

from dataclasses import dataclass

from pitchwork.domain import FEATURES, GOALKEEPER, OUTFIELD, POPULATIONS
from pitchwork.errors import SettingsError, require_above, require_integer

# The learning rates and batch sizes chosen for the final models.
TUNED_HYPERPARAMETERS = {
    GOALKEEPER: {"learning_rate": 0.01, "batch_size": 128},
    OUTFIELD: {"learning_rate": 0.0017320508075688787, "batch_size": 256},
}


@dataclass(frozen=True)
class Settings:
    """Settings for one training run.

    Training stops after ``epochs``, or after ``patience`` consecutive epochs with no improvement in validation MAE.
    A patience of None disables early stopping, and 0 is treated as 1.
    """

    experiment_name: str
    population: str
    learning_rate: float = 0.001
    batch_size: int = 256
    epochs: int = 30
    patience: int | None = 7
    random_state: int = 42
    hidden_size1: int = 64
    hidden_size2: int = 32

    def __post_init__(self):
        if not self.experiment_name.strip():
            raise SettingsError("experiment_name is blank")
        require_integer("the number of features", self.input_size)
        require_above("learning_rate", self.learning_rate)
        require_integer("random_state", self.random_state, minimum=0)
        for name in ("batch_size", "epochs", "hidden_size1", "hidden_size2"):
            require_integer(name, getattr(self, name))
        if self.patience is not None:
            require_integer("patience", self.patience, minimum=0)

    @property
    def input_size(self) -> int:
        if self.population not in POPULATIONS:
            raise SettingsError(
                f"population must be one of {POPULATIONS}, got {self.population!r}"
            )
        return len(FEATURES[self.population])

    @property
    def layer_sizes(self) -> tuple[int, int, int]:
        return self.input_size, self.hidden_size1, self.hidden_size2


@dataclass(frozen=True)
class CustomSettings(Settings):
    """Settings for a user-defined population and feature list."""

    features: tuple[str, ...] = ()

    @property
    def input_size(self) -> int:
        return len(self.features)


def baseline_settings(**changes) -> list[Settings]:
    """Return the default settings for each population, used as the baseline for tuning."""
    return [
        Settings(f"{population}_baseline", population, **changes)
        for population in POPULATIONS
    ]


def final_settings(**changes) -> list[Settings]:
    """Return the tuned settings for each population."""
    return [
        Settings(
            f"{population}_final",
            population,
            **(TUNED_HYPERPARAMETERS[population] | changes),
        )
        for population in POPULATIONS
    ]
