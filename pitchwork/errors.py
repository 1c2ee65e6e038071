"""Exception types and the argument checks that jobs run before starting any work."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


class PitchworkError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SettingsError(PitchworkError, ValueError):
    """A parameter is out of range or of the wrong type."""


class DataError(PitchworkError):
    """The input data is missing or invalid for the job."""


class ModelError(PitchworkError):
    """A saved model, checkpoint or preprocessing state cannot be used."""


class TrainingError(PitchworkError):
    """Training diverged."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``DataError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in present]
    if missing:
        raise DataError(f"required columns are missing: {', '.join(missing)}")


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``DataError`` listing any of the given columns that are not numeric."""
    non_numeric = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise DataError(f"columns must be numeric: {', '.join(non_numeric)}")


def require_integer(name: str, value: object, minimum: int = 1) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise SettingsError(
            f"{name} must be an integer of at least {minimum}, got {value!r}"
        )


def require_above(name: str, value: object, lower_bound: float = 0) -> None:
    if (
        isinstance(value, bool)
        or not isinstance(value, (int, float))
        or not lower_bound < value < math.inf
    ):
        raise SettingsError(
            f"{name} must be a finite number above {lower_bound}, got {value!r}"
        )
