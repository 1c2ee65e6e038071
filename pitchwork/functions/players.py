"""Row-level validation rules and feature expressions for player records."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pitchwork.domain import (
    FOOT,
    FOOT_CODES,
    FRACTIONAL_FEATURE,
    GOALKEEPER,
    OUTFIELD,
    TARGET,
    TARGET_RANGE,
)
from pitchwork.errors import DataError
from pitchwork.functions.numeric import is_infinite, is_missing, nan_to_null
from pitchwork.functions.sql import (
    array_of,
    case_when,
    first_match,
    literal,
    is_in,
    quoted,
)

# Goalkeeper predicate for each position column, in priority order.
GOALKEEPER_CONDITIONS = {
    "player_positions": "startswith(player_positions, 'GK')",
    "club_position": "club_position = 'GK'",
}

TARGET_MISSING = is_missing(TARGET)
TARGET_IN_RANGE = (
    f"({nan_to_null(TARGET)} BETWEEN {TARGET_RANGE[0]} AND {TARGET_RANGE[1]})"
)
TARGET_OUT_OF_RANGE = f"(NOT {TARGET_IN_RANGE})"
UNEXPECTED_FOOT = f"(NOT {is_in(FOOT, FOOT_CODES)})"
INFINITE_FEATURE = is_infinite(FRACTIONAL_FEATURE)

_FEATURE_REJECT_CONDITIONS = {
    "unexpected_foot": UNEXPECTED_FOOT,
    "infinite_feature": INFINITE_FEATURE,
}
_TARGET_REJECT_CONDITIONS = {
    "missing_target": TARGET_MISSING,
    "target_out_of_range": TARGET_OUT_OF_RANGE,
}

# Reason a record is rejected for scoring or training; null for valid records.
SCORING_REJECT_REASON = first_match(_FEATURE_REJECT_CONDITIONS)
TRAINING_REJECT_REASON = first_match(
    {**_TARGET_REJECT_CONDITIONS, **_FEATURE_REJECT_CONDITIONS}
)


def population_from(position_col: str) -> str:
    return first_match(
        {GOALKEEPER: GOALKEEPER_CONDITIONS[position_col]}, otherwise=OUTFIELD
    )


def population_label(columns: Collection[str]) -> str:
    """Derive the record's population from the highest-priority position column in ``columns``."""
    for position_col in GOALKEEPER_CONDITIONS:
        if position_col in columns:
            return population_from(position_col)
    raise DataError(
        f"cannot tell the populations apart without {' or '.join(GOALKEEPER_CONDITIONS)}"
    )


def feature_value(name: str) -> str:
    """Return a feature as a double, or null if it is missing. The preferred foot is encoded using ``FOOT_CODES``."""
    if name == FOOT:
        return case_when(FOOT, {foot: f"{code}D" for foot, code in FOOT_CODES.items()})
    return nan_to_null(quoted(name))


def feature_array(
    features: Mapping[str, Sequence[str]],
    value_fn: Callable[[str], str] = feature_value,
) -> str:
    """Build the array of feature values for the row's population."""
    return case_when(
        "population",
        {
            population: array_of(map(value_fn, names))
            for population, names in features.items()
        },
    )


def feature_name(features: Mapping[str, Sequence[str]], index: str = "position") -> str:
    """Return the name of the feature at a zero-based index of :func:`feature_array`."""
    names = case_when(
        "population",
        {population: literal(names) for population, names in features.items()},
    )
    return f"get({names}, {index})"
