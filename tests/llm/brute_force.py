"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def jaccard_pairs(texts, threshold_pct=80, width=5):
    """Return the Jaccard similarity of each pair of texts that meets the threshold, keyed by index pair."""
    shingle_sets = [shingles(text, width) for text in texts]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    unions = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlaps.items()
    }
    return {
        pair: overlaps[pair] / union
        for pair, union in unions.items()
        if 100 * overlaps[pair] >= threshold_pct * union
    }


def component_ids(ids, edges):
    """For each index, return the smallest non-null id in its connected component."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def is_valid_vector(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def cosine_pairs(vectors, threshold=0.9):
    valid_vectors = {
        i: np.array(vector)
        for i, vector in enumerate(vectors)
        if is_valid_vector(vector) and any(vector)
    }
    norms = {i: np.linalg.norm(vector) for i, vector in valid_vectors.items()}
    return [
        (a, b)
        for (a, x), (b, y) in combinations(valid_vectors.items(), 2)
        if len(x) == len(y) and x @ y / (norms[a] * norms[b]) >= threshold
    ]


def top_k(queries, candidates, k):
    def quantize(rows):
        return [
            (i, [math.floor(64 * x) for x in vector])
            for i, vector in rows
            if i is not None and is_valid_vector(vector)
        ]

    quantized_candidates = quantize(candidates)
    results = []
    for query_id, query in quantize(queries):
        eligible = [
            (i, vector)
            for i, vector in quantized_candidates
            if i != query_id and len(vector) == len(query)
        ]
        top_matches = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in eligible
        )[:k]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_matches, 1)
        ]
    return results


def remove_repeated_substrings(texts, length):
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def deduplicate_lines(texts, window_size=3):
    """Return each deduplicated text and its count of removed lines. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        lines, duplicate_indices = [] if text is None else text.split("\n"), set()
        for i in range(len(lines) - window_size + 1):
            window = tuple(lines[i : i + window_size])
            if window in seen and split_words("".join(window)):
                duplicate_indices.update(range(i, i + window_size))
            seen.add(window)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results.append((None if text is None else deduplicated, len(duplicate_indices)))
    return results
