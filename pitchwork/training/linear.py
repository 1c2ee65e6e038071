"""Single-pass least squares: tasks compute partial Gram matrices, and only their small sum is needed for the solve."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchwork.functions.sql import aliased_columns

# A variance below this fraction of the corresponding mean square is treated as numerical noise.
RANK_TOLERANCE = 1e-12

_PARTIAL_SCHEMA = "population string, sums array<double>"


class LinearFit(NamedTuple):
    """A fitted linear model and its R2 score. ``r2`` is None if the target is constant."""

    intercept: float
    coefficients: list[float]
    r2: float | None


def solve_normal_equations(flat_gram: np.ndarray) -> LinearFit:
    """Solve least squares from the flattened Gram matrix of the columns (1, features, target).

    Returns the minimum-norm solution if the features are rank deficient.
    """
    moments = flat_gram.reshape(math.isqrt(len(flat_gram)), -1) / flat_gram[0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    eigvals, eigvecs = np.linalg.eigh(covariance[:-1, :-1])
    nonzero = eigvals > RANK_TOLERANCE * np.trace(moments[1:-1, 1:-1])
    coefficients = eigvecs[:, nonzero] @ (
        covariance[:-1, -1] @ eigvecs[:, nonzero] / eigvals[nonzero]
    )
    target_varies = covariance[-1, -1] > RANK_TOLERANCE * moments[-1, -1]
    r2 = (
        min(1.0, float(coefficients @ covariance[:-1, -1] / covariance[-1, -1]))
        if target_varies
        else None
    )
    return LinearFit(
        float(means[-1] - means[:-1] @ coefficients), coefficients.tolist(), r2
    )


def sum_partials(partials_df: DataFrame, *keys: str) -> DataFrame:
    """Sum the per-task ``sums`` arrays element-wise, returning one array per key."""
    exploded_df = partials_df.selectExpr(*keys, "posexplode(sums) AS (cell, total)")
    totals_df = exploded_df.groupBy(*keys, "cell").agg(
        *aliased_columns(total="sum(total)")
    )
    return totals_df.groupBy(*keys).agg(
        *aliased_columns(sums="sort_array(collect_list(struct(cell, total))).total")
    )


def fit_least_squares(df: DataFrame) -> dict[str, LinearFit]:
    """Fit a linear regression of ``target`` on ``features`` for each population."""
    partials_df = df.select("population", "features", "target").mapInArrow(
        _compute_gram_matrices, _PARTIAL_SCHEMA
    )
    return {
        row.population: solve_normal_equations(np.array(row.sums))
        for row in sum_partials(partials_df, "population").collect()
    }


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram_matrices: dict[str, np.ndarray] = {}
    for batch in batches:
        for population in batch["population"].unique().to_pylist():
            group = batch.filter(pc.equal(batch["population"], population))
            features = group["features"].flatten().to_numpy().reshape(len(group), -1)
            augmented = np.column_stack(
                [np.ones(len(group)), features, group["target"].to_numpy()]
            )
            gram_matrices[population] = (
                gram_matrices.get(population, 0) + augmented.T @ augmented
            )
    for population, gram in gram_matrices.items():
        yield pa.record_batch({"population": [population], "sums": [gram.ravel()]})
