"""Bin packing of piece lengths into sequences. The cost depends on the sequence length, not the number of pieces."""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import numpy as np

LARGEST_COMBINATION = 3


class PackingLayout(NamedTuple):
    """A layout shared by ``copies`` sequences, each containing ``pieces[length]`` pieces of each length."""

    pieces: Counter
    copies: int


class PieceInventory:
    """Counts of unpacked pieces, with a subset-sum index over combinations of up to three pieces.

    ``ways[k][total]`` counts the combinations of k available pieces whose lengths sum to ``total``. Sums are
    small integers, so they index the array directly. At most three pieces of each length need to be indexed.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = [0] * (capacity + 1)
        self.ways = np.zeros((LARGEST_COMBINATION + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove pieces if ``count`` is negative."""
        n_indexed = min(self.counts[length], LARGEST_COMBINATION)
        self.counts[length] += count
        delta = min(self.counts[length], LARGEST_COMBINATION) - n_indexed
        for _ in range(delta):
            for n_pieces in range(LARGEST_COMBINATION, 0, -1):
                self.ways[n_pieces, length:] += self.ways[n_pieces - 1, :-length]
        for _ in range(-delta):
            for n_pieces in range(1, LARGEST_COMBINATION + 1):
                self.ways[n_pieces, length:] -= self.ways[n_pieces - 1, :-length]

    def complement(self, gap: int) -> list[int]:
        """Return the lengths of the fewest available pieces (up to three) that sum to ``gap``, or an empty list."""
        n_pieces = next(
            (k for k in range(1, LARGEST_COMBINATION + 1) if self.ways[k, gap]), 0
        )
        return self._combination(gap, n_pieces) if n_pieces else []

    def best_fit(self, gap: int) -> list[int]:
        """Return the longest available length that fits in ``gap`` as a one-element list, or an empty list."""
        return np.flatnonzero(self.ways[1, : gap + 1])[-1:].tolist()

    def _combination(self, total: int, n_pieces: int) -> list[int]:
        """Find ``n_pieces`` lengths that sum to ``total``, as equal as possible to save short pieces for small gaps."""
        if not self.ways[n_pieces, total]:
            return []
        if n_pieces == 1:
            return [total]
        min_length = -(-total // n_pieces)
        is_candidate = np.logical_and(
            self.ways[1, min_length : total + 1],
            self.ways[n_pieces - 1, total - min_length :: -1],
        )
        for length in map(int, min_length + np.flatnonzero(is_candidate)):
            self.add(length, -1)
            rest = self._combination(total - length, n_pieces - 1)
            self.add(length, 1)
            if rest:
                return [length, *rest]
        return []


def plan_layouts(counts: Mapping[int, int], capacity: int) -> Iterator[PackingLayout]:
    """Yield layouts that together pack exactly ``counts[length]`` pieces of each length, none exceeding ``capacity``.

    Each sequence starts with the longest piece. Exact fits are packed first and repeated as often as the inventory
    allows, then the remaining pieces are packed by best fit. Pieces over half the capacity go through both passes
    before the others: each needs its own sequence anyway, so they get priority on the short pieces that can fill it.
    """
    inventory = PieceInventory(counts, capacity)
    longest_first = sorted(counts, reverse=True)
    tiers = [n for n in longest_first if 2 * n > capacity], [
        n for n in longest_first if 2 * n <= capacity
    ]
    for tier, exact_only in product(tiers, (True, False)):
        for first_length in tier:
            while inventory.counts[first_length]:
                lengths = _fill_sequence(inventory, first_length, capacity)
                if exact_only and sum(lengths) < capacity:
                    break
                pieces = Counter(lengths)
                copies = min(
                    inventory.counts[length] // count
                    for length, count in pieces.items()
                )
                for length, count in pieces.items():
                    inventory.add(length, -copies * count)
                yield PackingLayout(pieces, copies)


def _fill_sequence(
    inventory: PieceInventory, first_length: int, capacity: int
) -> list[int]:
    """Add best-fit pieces after ``first_length`` until an exact complement fills the gap. Restores the inventory."""
    selected = []
    complement = []
    next_piece = [first_length]
    gap = capacity
    while next_piece and not complement:
        selected += next_piece
        inventory.add(next_piece[0], -1)
        gap -= next_piece[0]
        complement = inventory.complement(gap)
        next_piece = [] if complement else inventory.best_fit(gap)
    for length in selected:
        inventory.add(length, 1)
    return selected + complement
