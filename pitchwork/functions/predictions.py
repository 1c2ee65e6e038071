"""Row-level validation rules and aggregate metrics for predictions."""

from collections.abc import Sequence

from pitchwork.domain import (
    BAND_EDGES,
    BAND_LABELS,
    GROUP,
    POPULATIONS,
    PREDICTION_VALUES,
)
from pitchwork.functions.numeric import is_finite
from pitchwork.functions.sql import all_of, is_not_true, first_match, literal, is_in

KNOWN_POPULATION = is_in("population", POPULATIONS)
FINITE_VALUES = all_of(is_finite(name) for name in PREDICTION_VALUES)
COMPLETE_PREDICTION = all_of([f"{GROUP} IS NOT NULL", FINITE_VALUES])
VALID_PREDICTION = all_of([KNOWN_POPULATION, COMPLETE_PREDICTION])

# Reason a prediction is rejected; null for valid predictions.
PREDICTION_REJECT_REASON = first_match(
    {
        "unknown_population": is_not_true(KNOWN_POPULATION),
        "missing_player": f"{GROUP} IS NULL",
        "not_finite": is_not_true(FINITE_VALUES),
    }
)

RESIDUAL = "(predicted_overall - actual_overall)"


def error_metrics(error: str = "error") -> dict[str, str]:
    """Return aggregate expressions for mean error, MAE and RMSE.

    RMSE is clamped to at least MAE, since rounding could put it just below when all errors have the same magnitude.
    """
    mae = f"avg(abs({error}))"
    return {
        "mean_error": f"avg({error})",
        "mae": mae,
        "rmse": f"greatest(sqrt(avg({error} * {error})), {mae})",
    }


def squared_deviations(value: str) -> str:
    """Return the sum of squared deviations from the mean. Constant values give exactly 0, regardless of rounding."""
    return f"if(min({value}) = max({value}), 0D, var_pop({value}) * count({value}))"


def accuracy(error: str = RESIDUAL, actual: str = "actual_overall") -> dict[str, str]:
    """Return MAE, RMSE and R2 expressions. With constant actuals, R2 is 1 for a perfect fit and 0 otherwise."""
    metrics = error_metrics(error)
    r2 = f"1 - try_divide(sum({error} * {error}), {squared_deviations(actual)})"
    return {
        "mae": metrics["mae"],
        "rmse": metrics["rmse"],
        "r2": f"coalesce({r2}, double(max(abs({error})) = 0))",
    }


def direction_counts(error: str = RESIDUAL) -> dict[str, str]:
    return {
        "under_count": f"count_if({error} < 0)",
        "over_count": f"count_if({error} > 0)",
        "zero_count": f"count_if({error} = 0)",
    }


def band_number(
    rating: str = "actual_overall", edges: Sequence[float] = BAND_EDGES
) -> str:
    """Return the rating's one-based band index. Upper bounds are inclusive."""
    bands = {
        band_index: f"{rating} <= {literal(edge)}"
        for band_index, edge in enumerate(edges, start=1)
    }
    return first_match(bands, otherwise=len(edges) + 1)


def band_label(band_index: str, labels: Sequence[str] = BAND_LABELS) -> str:
    return f"element_at({literal(labels)}, {band_index})"
