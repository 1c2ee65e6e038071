"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets whose Jaccard similarity is at least t differ in at most k = (|A| + |B|)(1 - t) / (1 + t) elements. The domain
of shingle hashes is partitioned into g groups, and each group into three parts. A signature is a set's projection
onto two of a group's three parts. It takes two differences to change all three signatures of a group, so similar sets
share at least 2g - k signatures. g depends on the size band and is chosen so that some signatures are redundant.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import xxhash

from pitchwork.llm.hashing import GOLDEN_GAMMA, mix64

PARTS = 3
SUBSETS = np.array(list(combinations(range(PARTS), PARTS - 1)))

# Multiplier on the group count needed to guarantee recall. Extra groups let a set drop its most frequent signatures.
SURPLUS = 1.25


class Signatures(NamedTuple):
    """A set's signatures in one size band. Any similar set shares more than ``spare`` of them."""

    band: int
    spare: int
    hashes: np.ndarray


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles, after ASCII lowercasing.

    A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def generate_signatures(
    shingles: np.ndarray, threshold: Fraction
) -> Iterator[Signatures]:
    """Yield signatures for the set's own size band and each higher band that could contain a similar set.

    Band b covers sizes with bit length b. Two sets are compared in the band of the larger one.
    """
    size = len(shingles)
    if not size:
        return
    numer = threshold.numerator
    denom = threshold.denominator
    max_match_size = size * denom // numer
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    for band in range(size.bit_length(), max_match_size.bit_length() + 1):
        band_max = 2**band - 1
        n_groups = math.ceil(
            SURPLUS * (2 * band_max * (denom - numer) // (denom + numer) + 1) / 2
        )
        max_distance = (
            (size + min(band_max, max_match_size)) * (denom - numer) // (denom + numer)
        )

        part_ids = np.arange(n_groups * PARTS, dtype=np.uint64)
        boundary_sums = prefix_sums[
            np.append(
                shingles.searchsorted(part_ids * np.uint64(2**64 // len(part_ids))),
                size,
            )
        ]
        part_sums = (boundary_sums[1:] - boundary_sums[:-1]).reshape(n_groups, PARTS).T
        subset_sums = part_sums[SUBSETS].sum(axis=1).ravel()
        # Always drop empty signatures, since they would match unrelated sets.
        hashes = (
            subset_sums + (part_ids + np.uint64(band_max * PARTS)) * GOLDEN_GAMMA
        )[subset_sums != 0]
        n_spare = 2 * n_groups - max_distance - 1 - (len(part_ids) - len(hashes))
        if n_spare < 0:
            # Very small similar sets may share only empty signatures, so also match on individual shingles.
            hashes = np.concatenate([hashes, shingles + np.uint64(band)])
            n_spare = 0
        yield Signatures(band, n_spare, mix64(hashes))
