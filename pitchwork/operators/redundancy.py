"""Measure how much of each unused numeric column's variance is explained by the model's features.

A column that is almost fully explained, such as an aggregate of several skills, would only add collinearity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchwork.domain import ALL_FEATURES, NUMERIC_FEATURES
from pitchwork.errors import require_columns
from pitchwork.functions.sql import array_of, aliased_columns, quoted
from pitchwork.operators.populations import with_population
from pitchwork.operators.profiling import candidate_columns
from pitchwork.training.linear import sum_partials, solve_normal_equations


def compute_redundancy_r2(players: DataFrame) -> DataFrame:
    """Return the ``r2`` of a linear regression of each unused column on each population's numeric features.

    ``pairs`` counts the rows in which the column and all features are finite; columns with no such rows are omitted.
    ``r2`` is null for a constant column. Each task reduces its rows to Gram matrices, and only those are shuffled.
    """
    require_columns(players, ALL_FEATURES)
    columns = candidate_columns(players)
    values = aliased_columns(
        values=array_of(f"double({quoted(name)})" for name in columns)
    )
    keys = ["population", "column_name"]
    key_schema = "population string, column_name string"
    values_df = with_population(players).select("population", *values)
    partials_df = values_df.mapInArrow(
        partial(_sum_products, columns), f"{key_schema}, sums array<double>"
    )
    return (
        sum_partials(partials_df, *keys)
        .groupBy(*keys)
        .applyInArrow(_fit_r2, f"{key_schema}, pairs bigint, r2 double")
    )


def _sum_products(
    columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram_matrices: dict[tuple[str, str], np.ndarray] = {}
    for batch in batches:
        for population, features in NUMERIC_FEATURES.items():
            population_values = batch["values"].filter(
                pc.equal(batch["population"], population)
            )
            values = (
                population_values.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(columns))
            )
            design_matrix = np.column_stack(
                [np.ones(len(values)), values[:, [*map(columns.index, features)]]]
            )
            has_finite_features = np.isfinite(design_matrix).all(axis=1)
            for name, target in zip(columns, values.T):
                valid_mask = has_finite_features & np.isfinite(target)
                if name not in features and valid_mask.any():
                    augmented = np.column_stack(
                        [design_matrix[valid_mask], target[valid_mask]]
                    )
                    gram_matrices[population, name] = (
                        gram_matrices.get((population, name), 0)
                        + augmented.T @ augmented
                    )
    for (population, name), gram_matrix in gram_matrices.items():
        yield pa.record_batch(
            {
                "population": [population],
                "column_name": [name],
                "sums": [gram_matrix.ravel()],
            }
        )


def _fit_r2(key: tuple, total: pa.Table) -> pa.Table:
    sums = total["sums"][0].values.to_numpy()
    r2 = pa.array([solve_normal_equations(sums).r2], pa.float64())
    return pa.table(
        {
            "population": [key[0]],
            "column_name": [key[1]],
            "pairs": [int(sums[0])],
            "r2": r2,
        }
    )
