"""No-random-access (NRA) top-k aggregation (Fagin, Lotem and Naor, 2001) over the vectors in a single task."""

from typing import NamedTuple

import numpy as np


class ComponentBounds(NamedTuple):
    """Bounds from the entries scanned so far: each vector component lies within ``middle`` +/- ``doubt``."""

    middle: np.ndarray
    doubt: np.ndarray


class SortedLists:
    """One list of (value, row) pairs per dimension, sorted by value and only accessed sequentially.

    Weights can be positive or negative, so the lists are scanned inwards from both ends, and unread values are
    bounded by the values at the two cursors. Each round scans half of the remaining entries and caches the resulting
    bounds for later queries.
    """

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._rounds: list[ComponentBounds] = []
        self._exact: np.ndarray | None = None

    @property
    def rounds_read(self) -> int:
        return len(self._rounds)

    def top(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and inner products of each query's top ``k`` ``allowed`` rows.

        Ties are broken by the lowest row index.
        """
        query_idx, row_idx = np.nonzero(self.contenders(queries, allowed, k))
        candidate_rows, inverse_idx = np.unique(row_idx, return_inverse=True)
        scores = (queries @ self._resolve(candidate_rows).T)[query_idx, inverse_idx]
        order = np.lexsort((row_idx, -scores, query_idx))
        top_k = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k]
        return query_idx[top_k], row_idx[top_k], scores[top_k]

    def contenders(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a mask of each query's top-k candidate rows, including ties.

        Scans until no other row's upper bound reaches the query's k-th largest lower bound.
        """
        weights = queries.astype(np.float32)
        max_abs_values = np.abs(self._values[[0, -1]]).max(axis=0).astype(np.float32)
        # Bounds are computed in float32, so widen them by more than the worst-case rounding error.
        tolerance = (
            np.abs(weights)
            @ max_abs_values
            * (weights.shape[1] + 8)
            * np.finfo(np.float32).eps
        )
        is_candidate = allowed.copy()
        active_queries = np.flatnonzero(is_candidate.sum(axis=1) > k)
        for round_idx in range(len(self._rows).bit_length()):
            if not len(active_queries):
                break
            row_idx = np.flatnonzero(is_candidate[active_queries].any(axis=0))
            bounds = self._round(round_idx)
            active_pairs = np.ix_(active_queries, row_idx)
            estimate = np.where(
                is_candidate[active_pairs],
                weights[active_queries] @ bounds.middle[row_idx].T,
                -np.inf,
            )
            max_error = np.abs(weights[active_queries]) @ bounds.doubt[row_idx].T
            kth_lower = (
                np.partition(estimate - max_error, -k, axis=1)[:, -k]
                - 2 * tolerance[active_queries]
            )
            is_candidate[active_pairs] = remaining = (
                estimate + max_error >= kth_lower[:, None]
            )
            active_queries = active_queries[
                (remaining.sum(axis=1) > k) & (remaining & (max_error > 0)).any(axis=1)
            ]
        return is_candidate

    def _round(self, round_idx: int) -> ComponentBounds:
        while self.rounds_read <= round_idx:
            n_unread = len(self._rows) >> (self.rounds_read + 1)
            unread_start = (len(self._rows) - n_unread) // 2
            self._rounds.append(self._reveal(unread_start, unread_start + n_unread))
        return self._rounds[round_idx]

    def _reveal(self, unread_start: int, unread_end: int) -> ComponentBounds:
        """Compute the component bounds after scanning all entries outside ``[unread_start, unread_end)``."""
        low = self._values[max(unread_start - 1, 0)]
        high = self._values[min(unread_end, len(self._rows) - 1)]
        midpoint = np.tile(((high + low) / 2).astype(np.float32), (len(self._rows), 1))
        max_error = np.tile(((high - low) / 2).astype(np.float32), (len(self._rows), 1))
        for scanned in slice(unread_start), slice(unread_end, None):
            np.put_along_axis(
                midpoint, self._rows[scanned], self._values[scanned], axis=0
            )
            np.put_along_axis(max_error, self._rows[scanned], 0, axis=0)
        return ComponentBounds(midpoint, max_error)

    def _resolve(self, row_idx: np.ndarray) -> np.ndarray:
        """Return the exact vectors for the given rows. This requires one full scan, which is cached for all queries."""
        if self._exact is None:
            self._exact = np.empty_like(self._values)
            np.put_along_axis(self._exact, self._rows, self._values, axis=0)
        return self._exact[row_idx]
