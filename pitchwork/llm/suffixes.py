"""Task-local suffix operations: bucket assignment and depth-limited radix sorting within a bucket."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from pitchwork.llm.hashing import GOLDEN_GAMMA

DIGIT_BYTES = 8

# Bytes hashed at a time, so that the working arrays fit in the CPU cache.
SLAB_BYTES = 2**16

# Split a segment after about this many windows even if its anchor is unchanged, e.g. in a text that repeats one word.
SEGMENT_WINDOWS = 512

POSITION_MASK = np.uint64(2**28 - 1)


class AnchorSegments(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``sightings`` counts the anchor's occurrences in each run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def iter_anchor_segments(
    data: bytes, offsets: np.ndarray, length: int, anchor_length: int
) -> Iterator[AnchorSegments]:
    """Group the ``length``-byte windows of each text ``data[offsets[i]:offsets[i + 1]]`` into segments by anchor.

    A window's anchor (minimizer) is the minimum hash of its ``anchor_length``-byte substrings. It depends only on the
    window's bytes, so equal windows have the same anchor, and each counts as a separate occurrence of it.
    """
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.union1d(offsets, stops)
    for base in range(0, len(data) - length + 1, SLAB_BYTES):
        hashes = _substring_hashes(
            data[base : base + SLAB_BYTES + length - 1], anchor_length
        )
        packed_hashes = hashes & ~POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _aggregate_by_doubling(
            packed_hashes,
            1,
            length - anchor_length + 1,
            lambda left, right, _: np.minimum(left, right),
        )

        slab_boundaries = (
            boundaries[slice(*boundaries.searchsorted([base, base + len(minimizers)]))]
            - base
        )
        starts = np.union1d(
            np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1])),
            slab_boundaries,
        )
        window_counts = np.diff(starts, append=len(minimizers))
        anchors = hashes[minimizers[starts] & POSITION_MASK]
        text_indices = offsets.searchsorted(starts + base, "right") - 1
        in_bounds = starts + base < stops[text_indices]
        if in_bounds.any():
            text_indices = text_indices[in_bounds]
            window_counts = window_counts[in_bounds]
            anchors = anchors[in_bounds]
            starts = starts[in_bounds] + base - offsets[text_indices]
            is_new_segment = (
                (np.diff(text_indices) != 0)
                | (np.diff(anchors) != 0)
                | (np.diff(starts // SEGMENT_WINDOWS) != 0)
            )
            first_indices = np.flatnonzero(np.append(True, is_new_segment))
            occurrences = np.diff(first_indices, append=len(starts))
            window_counts = np.add.reduceat(window_counts, first_indices)
            yield AnchorSegments(
                text_indices[first_indices],
                starts[first_indices],
                window_counts,
                anchors[first_indices].view(np.int64),
                occurrences,
            )


def find_repeated_suffixes(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions in ``suffixes`` whose ``depth``-byte prefix is duplicated, sorted by that prefix.

    Uses a most-significant-digit radix sort with eight-byte digits. Each pass splits groups with a common prefix by
    their next digit. Singleton groups are dropped, so the groups remaining at ``depth`` are the repeats.
    """
    digits = _radix_digits(data, ">u8")
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]:
        digit = digits[offset:].take(suffixes)
        splits = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if not len(splits):
            continue
        bounds = np.flatnonzero(np.append(is_group_start, True))
        groups = np.unique(bounds.searchsorted(splits, "right") - 1)
        sizes = bounds[groups + 1] - bounds[groups]
        indices = concat_ranges(bounds[groups], sizes)
        digit_order = np.argsort(digit[indices])
        group_ids = np.repeat(
            np.arange(len(groups), dtype=np.min_scalar_type(len(groups))), sizes
        )
        sorted_indices = indices[
            digit_order[np.argsort(group_ids[digit_order], kind="stable")]
        ]
        suffixes = suffixes.copy()
        suffixes[indices], digit[indices] = (
            suffixes[sorted_indices],
            digit[sorted_indices],
        )
        is_group_start[1:] |= digit[1:] != digit[:-1]
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return suffixes if len(suffixes) > 1 else suffixes[:0]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def _radix_digits(data: bytes, dtype: str) -> np.ndarray:
    """Read the eight bytes starting at each offset as an unsigned integer."""
    return np.ndarray(len(data) - DIGIT_BYTES + 1, dtype, data, strides=1).astype(
        np.uint64
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    def combine_hashes(
        left: np.ndarray, right: np.ndarray, current_width: int
    ) -> np.ndarray:
        combined = left * np.uint64(pow(int(GOLDEN_GAMMA), current_width, 2**64))
        combined += right
        return combined

    hashes = _radix_digits(data, "<u8") * GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(32)
    return _aggregate_by_doubling(hashes, DIGIT_BYTES, length, combine_hashes)


def _aggregate_by_doubling(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``current_width`` to ``width`` positions by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width = current_width + step
    return values
