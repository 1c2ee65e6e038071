"""NumPy kernels for :mod:`pitchwork.operators.associations`, each run on a bounded batch of rows within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pitchwork.domain import NUMERIC_FEATURES

ERROR_COLUMNS = {"signed": "error", "absolute": "absolute_error"}

# Column order of the ``features`` array, and the indices of each population's features within it.
FEATURE_COLUMNS = tuple(
    dict.fromkeys(name for names in NUMERIC_FEATURES.values() for name in names)
)
FEATURE_INDICES = {
    population: [*map(FEATURE_COLUMNS.index, names)]
    for population, names in NUMERIC_FEATURES.items()
}


def compute_rank_products(keys: list[str], group: pa.Table) -> pa.Table:
    """Sum the squares and cross products of centred feature and error ranks, per feature, over a complete group."""
    positions, features = _extract_population_features(group)
    valid_mask = ~np.isnan(features)
    ranks = _ranks_per_feature(features, valid_mask)
    result = {key: pa.repeat(group[key][0], len(positions)) for key in keys}
    result |= {
        "position": positions,
        "pairs": valid_mask.sum(axis=1),
        "feature_squares": _rowwise_dot(ranks, ranks),
    }
    for kind, column in ERROR_COLUMNS.items():
        error_ranks = _masked_ranks(group[column].to_numpy(), valid_mask)
        result |= {
            f"{kind}_product": _rowwise_dot(ranks, error_ranks),
            f"{kind}_squares": _rowwise_dot(error_ranks, error_ranks),
        }
    return pa.table(result)


def stretch_cells(
    scope: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into chunks, each keyed by its minimum ``level``, and sum their ranks per feature value.

    Tied levels can span batches, so a group's first and last level in a batch each form a separate chunk.
    All chunks of the same tie then share a key and can be merged.
    """
    for batch in batches:
        levels = batch["level"].to_numpy()
        encoded_keys = [
            batch[name].dictionary_encode().indices.to_numpy() for name in scope
        ]
        group_starts = np.flatnonzero(
            np.diff(encoded_keys, prepend=-1).any(axis=0)
        ).tolist()
        for start, end in zip(group_starts, [*group_starts[1:], len(levels)]):
            group = levels[start:end]
            boundaries = sorted(
                {
                    0,
                    group.searchsorted(group[0], "right"),
                    group.searchsorted(group[-1]),
                    len(group),
                }
            )
            for low, high in zip(boundaries, boundaries[1:]):
                yield from _value_sums(
                    [*scope, "level"], pa.table(batch.slice(start + low, high - low))
                ).to_batches()


def _value_sums(keys: list[str], chunk: pa.Table) -> pa.Table:
    positions, features = _extract_population_features(chunk)
    valid_mask = ~np.isnan(features)
    ranks = _masked_ranks(chunk["level"].to_numpy(), valid_mask)[valid_mask]
    unpivoted = {
        "position": positions.repeat(valid_mask.sum(axis=1)),
        "value": features[valid_mask],
        "rank": ranks,
        "square": ranks**2,
    }
    grouped = pa.table(unpivoted).group_by(["position", "value"], use_threads=False)
    sums = grouped.aggregate([("rank", "count"), ("rank", "sum"), ("square", "sum")])
    column_map = {
        "position": "position",
        "value": "value",
        "size": "rank_count",
        "sum": "rank_sum",
        "squares": "square_sum",
    }
    key_columns = {key: pa.repeat(chunk[key][0], len(sums)) for key in keys}
    return pa.table(
        key_columns | {name: sums[source] for name, source in column_map.items()}
    )


def _extract_population_features(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the population's feature indices and a matrix of values with one row per feature and NaN for null."""
    positions = np.array(FEATURE_INDICES[table["population"][0].as_py()], np.int32)
    values = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return positions, values.reshape(len(table), -1).T[positions]


def _ranks_per_feature(features: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return centred average ranks within each row of the matrix, with 0 for missing values."""
    num_samples = features.shape[1]
    order = (
        np.argsort(np.where(valid_mask, features, np.inf))
        + num_samples * np.arange(len(features))[:, None]
    ).ravel()
    sorted_values = features.ravel()[order]
    is_run_start = np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    is_run_start[::num_samples] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(sorted_values))
    ranks = np.empty(features.size)
    ranks[order] = np.repeat(run_starts % num_samples + run_lengths / 2, run_lengths)
    return (
        ranks.reshape(features.shape) - valid_mask.sum(axis=1, keepdims=True) / 2
    ) * valid_mask


def _masked_ranks(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return centred average ranks of the ``values`` selected by each row of ``valid_mask``, with 0 elsewhere."""
    # Most features have no missing values, so they reuse the unmasked ranking in the first row.
    has_missing = ~valid_mask.all(axis=1)
    masks = np.vstack([np.ones(len(values), bool), valid_mask[has_missing]])
    order = np.argsort(values)
    counts = np.zeros((len(masks), len(values) + 1), np.int32)
    np.cumsum(masks.take(order, axis=1), axis=1, out=counts[:, 1:])
    count_lt, count_le = (
        counts.take(values[order].searchsorted(values, side), axis=1)
        for side in ("left", "right")
    )
    return ((count_lt + count_le - counts[:, -1:]) * masks / 2)[
        has_missing.cumsum() * has_missing
    ]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
