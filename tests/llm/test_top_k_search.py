import math

import numpy as np
import pytest

from pitchwork.llm import top_k_search
from pitchwork.llm.sorted_lists import SortedLists
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows


@pytest.mark.parametrize("spread", [1, 30, 10**8])
@pytest.mark.parametrize("count", [1, 2, 6, 7, 300])
def test_sorted_lists_return_exact_top_k_with_ties_and_large_values(spread, count):
    rng = np.random.default_rng(count)
    vectors, queries = (
        rng.integers(-spread, spread + 1, (n_rows, 9)) for n_rows in (count, 20)
    )
    queries[0], vectors[::3] = 0, vectors[0] + rng.integers(2, size=vectors[::3].shape)
    allowed_mask = rng.random((20, count)) < 0.9
    expected = [
        (query_index, row, -neg_score)
        for query_index, query in enumerate(queries)
        for neg_score, row in sorted(
            (-int(query @ vectors[row]), row)
            for row in np.flatnonzero(allowed_mask[query_index])
        )[:5]
    ]
    assert list(zip(*SortedLists(vectors).top(queries, allowed_mask, 5))) == expected


def test_search_stops_after_one_round_when_top_k_is_well_separated():
    vectors = np.random.default_rng(0).integers(-5, 6, (1000, 8))
    vectors[[10, 500]] += 100
    index = SortedLists(vectors)
    candidate_mask = index.contenders(
        np.ones((1, 8), np.int64), np.ones((1, 1000), bool), 2
    )
    assert (
        np.flatnonzero(candidate_mask).tolist() == [10, 500] and index.rounds_read == 1
    )


def test_search_over_shards_and_blocks_matches_brute_force(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(top_k_search, "SHARD_COMPONENTS", 500)
    monkeypatch.setattr(top_k_search, "BLOCK_COMPONENTS", 150)
    vectors = (np.random.default_rng(0).normal(size=(200, 8)) / 20).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 15))
    rows += [
        (300, None),
        (305, []),
        (310, [0.0] * 8),
        (315, [1.0, 2.0]),
        (316, [-1.0, 0.5]),
    ]
    rows += [(None, vectors[1]), (1, vectors[1])]
    rows += [
        (320 + 5 * i, [invalid, *vectors[0][1:]])
        for i, invalid in enumerate((None, math.nan, -math.inf))
    ]
    large_norm_row = (400, [1e300] * 8)
    embeddings = made_up.embeddings(spark, [*rows, large_norm_row])
    queries = embeddings.filter("vec_id % 5 = 0")
    expected = brute_force.top_k(
        [row for row in rows if row[0] is not None and row[0] % 5 == 0], rows, 7
    )
    assert_same_rows(
        top_k_search.search_top_k(queries.union(queries), embeddings, 7), expected
    )
