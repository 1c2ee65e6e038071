import math
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from pitchwork.llm import embedding_dedup
from pitchwork.llm.embedding_dedup import Hyperplanes, link_embeddings
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows


def make_vectors_with_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("rows", [100, 100_000, 10_000_000])
def test_lsh_miss_rate_at_threshold_matches_target_for_any_row_count(rows):
    rng = np.random.default_rng(0)
    planes = Hyperplanes.sized_for(rows, 0.9, miss_rate=0.02, seed=0)
    vectors = rng.normal(size=(5000, 64))
    paired_vectors = make_vectors_with_cosine(rng, vectors, 0.9)
    collisions = [
        planes.codes(vectors, table) == planes.codes(paired_vectors, table)
        for table in range(planes.tables)
    ]
    assert 0.97 < np.any(collisions, axis=0).mean() < 1


@pytest.mark.parametrize("rows", [100, 10_000_000_000])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs(rows):
    rng = np.random.default_rng(0)
    planes = Hyperplanes.sized_for(rows, 0.9, miss_rate=0.02, seed=0)
    vectors = rng.normal(size=(5000, 64))

    def pass_rate(paired_vectors: np.ndarray, miss_rate: float) -> float:
        left_bits, right_bits = (
            planes.sketched_sides(planes.sketches(batch))
            for batch in (vectors, paired_vectors)
        )
        return np.mean(
            (left_bits != right_bits).sum(axis=(1, 2))
            <= planes.sketch_tolerance(0.9, miss_rate)
        )

    assert (
        0.97
        < pass_rate(make_vectors_with_cosine(rng, vectors, 0.9), miss_rate=0.02)
        < 1
    )
    assert pass_rate(make_vectors_with_cosine(rng, vectors, 0.9), miss_rate=1e-5) == 1
    assert pass_rate(rng.normal(size=vectors.shape), miss_rate=1e-5) < 0.001


def test_links_and_components_match_brute_force(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 50)
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 100)
    monkeypatch.setattr(embedding_dedup, "TABLES_PER_PASS", 8)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 16))
    tight_cluster = make_vectors_with_cosine(rng, base[[0] * 110], 0.99)
    loose_cluster = make_vectors_with_cosine(rng, base[[0] * 30], 0.91)
    just_above = 7 * make_vectors_with_cosine(rng, base, 0.9000001)
    just_below = make_vectors_with_cosine(rng, base, 0.8999999)
    vectors = np.vstack(
        [base, just_above, just_below, tight_cluster, loose_cluster]
    ).tolist()
    vectors += [vectors[1]] * 20 + [vectors[200]] * 3 + [[1.0, 2.0], [2.0, 4.1]]
    vectors += [
        None,
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        *([invalid, *vectors[2][1:]] for invalid in (None, math.nan, math.inf)),
    ]
    rows = [*enumerate(vectors), (3, vectors[3]), (None, vectors[4])]

    ids = [row[0] for row in rows]
    edges = brute_force.cosine_pairs([row[1] for row in rows])
    degrees = Counter(chain.from_iterable(edges))
    component_ids = brute_force.component_ids(ids, edges)
    expected = [
        (vec_id, degrees[i], component_id, vec_id == component_id)
        for i, (vec_id, component_id) in enumerate(zip(ids, component_ids))
    ]
    actual = link_embeddings(made_up.embeddings(spark, rows), miss_rate=1e-6).collect()
    assert_same_rows(
        [(row.vec_id, row.n_links, row.component_id, row.kept) for row in actual],
        expected,
    )
    assert made_up.extra_columns_preserved(actual)
