"""A binary decision tree (Breiman et al., 1984), fitted on a small table and applied as a Spark expression."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Split(NamedTuple):
    """An internal node that sends rows with ``feature <= threshold`` to ``low`` and all other rows to ``high``.

    Leaves are boolean predictions.
    """

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: pd.DataFrame,
    labels: np.ndarray,
    max_depth: int = 8,
    min_samples_leaf: int = 4,
) -> Tree:
    """Fit a tree by minimising entropy, stopping when a node is pure, at ``max_depth`` or too small to split.

    Ties are broken in favour of the first candidate split.
    """
    splits = [
        (*best_split, name)
        for name in features
        if (
            best_split := _find_best_threshold(
                features[name].to_numpy(), labels, min_samples_leaf
            )
        )
    ]
    if not max_depth or not splits or labels.all() or not labels.any():
        return bool(2 * labels.sum() >= len(labels))
    _, threshold, name = min(splits, key=lambda split: split[0])
    is_low = features[name].to_numpy() <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(name, threshold, low, high)


def tree_to_column(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    low = tree_to_column(tree.low, features)
    high = tree_to_column(tree.high, features)
    return when(features[tree.feature] <= tree.threshold, low).otherwise(high)


def _find_best_threshold(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float] | None:
    """Return ``(entropy, threshold)`` for the split with the lowest weighted entropy, or None if no split is valid."""
    order = np.argsort(values, kind="stable")
    values, counts_below = values[order], np.arange(1, len(values))
    counts_above = len(values) - counts_below
    positives_below = np.cumsum(labels[order])[:-1]
    positives_above = labels.sum() - positives_below
    entropy = _entropy(positives_below, counts_below) + _entropy(
        positives_above, counts_above
    )
    valid_splits = np.flatnonzero(
        (values[1:] > values[:-1])
        & (np.minimum(counts_below, counts_above) >= min_samples_leaf)
    )
    if not len(valid_splits):
        return None
    best_index = valid_splits[entropy[valid_splits].argmin()]
    return (
        round(float(entropy[best_index]), 9),
        float(values[best_index] + values[best_index + 1]) / 2,
    )


def _entropy(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(totals / np.maximum(count, 1))
        for count in (positives, totals - positives)
    )
