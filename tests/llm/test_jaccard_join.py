import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from pitchwork.errors import SettingsError
from pitchwork.llm import jaccard_join, neighbourhoods
from pitchwork.llm.partenum import generate_signatures
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows


def make_corpus() -> list[tuple]:
    """Build chains and clusters of near-duplicates around the threshold, plus shared boilerplate and edge cases."""
    rng, texts = random.Random(0), []
    for size in (5, 8, 9, 12, 19, 34, 36, 66, 70, 130, 260):
        texts.append(made_up.make_random_text(rng, size))
        for _ in range(6):
            texts.append(
                rng.choice(
                    [
                        made_up.apply_random_edits(rng, texts[-1], size // 60 + 1),
                        f"{texts[-1]} more",
                    ]
                )
            )
    base_text = made_up.make_random_text(rng, 90)
    boilerplate = made_up.make_random_text(rng, 40)
    texts += [
        made_up.apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(50)
    ]
    texts += [
        f"{boilerplate} {made_up.make_random_text(rng, rng.randint(1, 60))}"
        for _ in range(40)
    ]
    texts += [
        long_text := made_up.make_random_text(rng, 20_000),
        made_up.apply_random_edits(rng, long_text, 200),
        "la " * 300,
        "LA\tla\nla\x0bla\rla",
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "Één",
        "één",
        "a b",
        "a b",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *[(900, "twice the same")] * 2,
        (900, "other"),
        (None, "other"),
        (None, "z"),
    ]


@pytest.fixture
def small_limits(monkeypatch, many_tasks):
    """Lower the limits to trigger hot signatures, neighbourhood slicing and tiling, as very large groups would."""
    monkeypatch.setattr(jaccard_join, "SLICE_ROWS", 3)
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 12)
    monkeypatch.setattr(jaccard_join, "COLUMNS_PER_PRODUCT", 50)
    monkeypatch.setattr(neighbourhoods, "SIGNATURES_PER_FLUSH", 500)
    monkeypatch.setattr(neighbourhoods, "HOT_HOLDERS", 12)
    monkeypatch.setattr(neighbourhoods, "SAMPLE_HITS", 6)


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(19, 20), Fraction(1)]
)
def test_shared_signatures_exceed_spare_count_at_threshold(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 40)] * 20 + [*range(40, 600, 3)]:
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_differences = int(union_size * (1 - threshold))
        n_right_only = rng.integers(n_differences + 1)
        sets = np.sort(elements[n_right_only:]), np.sort(
            elements[: union_size - n_differences + n_right_only]
        )
        band = max(map(len, sets)).bit_length()
        left, right = (
            next(
                sigs
                for sigs in generate_signatures(shingles, threshold)
                if sigs.band == band
            )
            for shingles in sets
        )
        assert len(np.intersect1d(left.hashes, right.hashes)) > max(
            left.spare, right.spare
        )


def test_groups_match_brute_force(spark, small_limits):
    ids, texts = zip(*make_corpus())
    components = brute_force.component_ids(ids, brute_force.jaccard_pairs(texts))
    assert max(Counter(components).values()) > 20
    expected = zip(ids, (len(brute_force.shingles(text)) for text in texts), components)
    assert_same_rows(
        jaccard_join.jaccard_groups(made_up.documents(spark, make_corpus())), expected
    )


def test_pairs_match_brute_force_with_custom_settings(spark, small_limits):
    texts = list(dict.fromkeys(text for _, text in make_corpus()))
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force.jaccard_pairs(texts, 70, width=3).items()
    ]
    assert_same_rows(
        jaccard_join.similar_pairs(
            made_up.documents(spark, list(enumerate(texts))), 0.7, 3
        ),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    rows = [(3, at_threshold[0]), (2, at_threshold[1]), (None, at_threshold[1])]
    rows += [(4, "x"), (4, "x"), (4, "X"), (5, None), (6, "")]
    docs = made_up.documents(spark, rows)
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.selectExpr("doc_id", "lower(text)"),
        [(2, at_threshold[1]), (4, "x"), (5, None), (6, "")],
    )


def test_shared_boilerplate_alone_produces_no_candidates(spark):
    rng = random.Random(1)
    boilerplate = made_up.make_random_text(rng, 60)
    rows = [
        (i, f"{boilerplate} {made_up.make_random_text(rng, 200)}".encode())
        for i in range(300)
    ]
    texts = spark.createDataFrame(rows, "owner long, text binary")
    assert (
        neighbourhoods.find_neighbourhoods(
            texts, 300, 80_000, 5, Fraction(4, 5)
        ).count()
        == 0
    )


@pytest.mark.parametrize("threshold", [0, 1.5, float("nan")])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(SettingsError):
        jaccard_join.jaccard_groups(made_up.documents(spark, []), threshold)
