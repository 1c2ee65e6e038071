import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchwork.llm import substring_dedup, suffixes
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"abab", b"\0" * 9]), min_size=21, max_size=60
    ),
    st.integers(8, 21),
)
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(parts, depth):
    data = b"".join(parts)
    windows = [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]
    counts = Counter(windows)
    actual = suffixes.find_repeated_suffixes(
        data, np.arange(len(windows)), depth
    ).tolist()
    assert sorted(actual) == [
        offset for offset, window in enumerate(windows) if counts[window] > 1
    ]
    assert [windows[offset] for offset in actual] == sorted(
        windows[offset] for offset in actual
    )


def test_each_window_has_one_content_defined_anchor(monkeypatch):
    monkeypatch.setattr(suffixes, "SLAB_BYTES", 97)
    rng = random.Random(0)
    passage = made_up.make_random_text(rng, 50)
    texts = [
        f"{made_up.make_random_text(rng, size)}{passage * (size % 3)}".encode()
        for size in (0, 1, 3, 9, 0, 40, 41, 6)
    ]
    bounds = np.cumsum([0, *map(len, texts)])
    positions = []
    anchors = {}
    for segments in suffixes.iter_anchor_segments(b"".join(texts), bounds, 40, 13):
        for text_index, start, n_windows, anchor, _ in zip(*segments):
            for offset in range(start, start + n_windows):
                positions.append((text_index, offset))
                assert (
                    anchors.setdefault(texts[text_index][offset : offset + 40], anchor)
                    == anchor
                )
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 39)
    ]


@pytest.mark.parametrize(
    "bucket_excerpts",
    [substring_dedup.MAX_BUCKET_EXCERPTS, 3],
    ids=["plain", "crowded"],
)
def test_substring_removal_matches_brute_force(
    spark, monkeypatch, many_tasks, bucket_excerpts
):
    monkeypatch.setattr(substring_dedup, "MAX_BUCKET_EXCERPTS", bucket_excerpts)
    rng = random.Random(0)
    passage = made_up.make_random_text(rng, 30)
    base_text = made_up.make_random_text(rng, 150)
    digits = "".join(rng.choices("0123456789", k=400))
    texts = [
        f"{made_up.make_random_text(rng, 9)} {passage}{made_up.make_random_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [
        made_up.apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(15)
    ]
    texts += [
        f"<{digits[:50]}>",
        f"[{digits[:50]}]",
        f"<{digits[60:109]}>",
        f"[{digits[60:109]}]",
    ]
    texts += [
        digits[200:230],
        digits[230:260],
        digits[200:260],
        f"{digits[300:360]}|{digits[300:360]}",
    ]
    texts += [
        "x" * 50,
        "y" * 51,
        "é" * 3000,
        "ab " * 700,
        made_up.make_random_text(rng, 30_000) + passage,
    ]
    texts += [None, "", "short", "short"]
    rows = [
        *enumerate(texts),
        *[(900, made_up.make_random_text(rng, 30))] * 2,
        (900, made_up.make_random_text(rng, 30)),
        (None, passage),
    ]

    actual = substring_dedup.remove_repeated_substrings(
        made_up.documents(spark, rows), min_length=50
    ).collect()
    reference_results = brute_force.remove_repeated_substrings(
        [text for _, text in rows], 50
    )
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, reference_results)
    ]
    assert_same_rows(
        [(row.doc_id, row.n_bytes, row.spans, bytes(row.kept)) for row in actual],
        expected,
    )
    assert made_up.extra_columns_preserved(actual)
