import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchwork.errors import DataError
from pitchwork.llm.layouts import plan_layouts
from pitchwork.llm.packing import assemble_sequences, tokenize_and_chunk, place_pieces
from pitchwork.llm.queries import tokenizer_path
from pitchwork.llm.tokens import TextEncoder
from tests.llm import made_up


def unpack_tokens(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def get_packed_lengths(lengths, capacity):
    layouts = plan_layouts(Counter(lengths), capacity)
    return sorted(
        sorted(layout.pieces.elements())
        for layout in layouts
        for _ in range(layout.copies)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    parts = [
        *map(chr, range(0x180)),
        *" \n.,'s" * 30,
        *"abcde" * 40,
        *"́  Σς漢𝔸",
        "<|endoftext|>",
        "'ll",
    ]
    for text in (
        "".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)
    ):
        assert (
            unpack_tokens(encoder.encode(text.encode()))
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_layouts_pack_each_piece_once_within_capacity(lengths):
    sequences = get_packed_lengths(lengths, 24)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(sum(sequence) <= 24 for sequence in sequences)
    assert sum(sum(sequence) <= 12 for sequence in sequences) <= 1


def test_exact_fit_uses_fewer_sequences_than_best_fit_alone():
    assert get_packed_lengths([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]
    assert get_packed_lengths([51, 27, 26, 23, 23, 50], 100) == [
        [23, 26, 51],
        [23, 27, 50],
    ]
    assert get_packed_lengths([70, 29, 11, 10, 9, 71], 100) == [
        [9, 10, 11, 70],
        [29, 71],
    ]


def test_short_pieces_are_packed_with_long_pieces_first():
    assert len(get_packed_lengths([60] * 40 + [25] * 40, 100)) == 40


def test_sequence_count_is_near_lower_bound_for_billion_pieces():
    lengths = np.random.default_rng(0).lognormal(4.3, 0.9, 20_000).astype(int) % 512 + 1
    counts = {int(length): count * 50_000 for length, count in Counter(lengths).items()}
    lower_bound = sum(length * count for length, count in counts.items()) / 512
    assert (
        sum(layout.copies for layout in plan_layouts(counts, 512))
        <= 1.0001 * lower_bound
    )


def test_all_pieces_round_trip_through_packed_sequences(spark, many_tasks):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [
        (i, made_up.make_random_text(rng, rng.randint(1, 40))) for i in range(150)
    ] + [(150, "same")] * 70
    rows += [
        (151, None),
        (152, ""),
        (None, "no id"),
        (153, "a " * 63),
        (154, "a " * 64),
        (155, "long " * 20_000),
    ]
    docs = made_up.documents(spark, rows)
    keep_columns = ["doc_id", *made_up.COLLIDING_COLUMNS]
    placed = place_pieces(
        tokenize_and_chunk(
            docs, tokenizer_path(), end_id=1, capacity=64, keep=keep_columns
        ),
        capacity=64,
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, start, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    pieces = placed.collect()
    sequences = {
        row.sequence_id: unpack_tokens(row.token_ids)
        for row in assemble_sequences(placed).collect()
    }
    ids = [
        tuple(sequences[row.sequence_id][row.offset :][: row.length]) for row in pieces
    ]
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, token_ids)
            for row, token_ids in zip(pieces, ids)
        )
        == expected
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) == math.ceil(sum(row.length for row in pieces) / 64)
    assert made_up.extra_columns_preserved(pieces, replaced=["start"])


def test_phases_are_packed_separately_and_in_order(spark):
    pieces = spark.range(90).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length"
    )
    pieces = pieces.selectExpr("*", "nullif(doc_id % 3, 0) AS part")
    placed = sorted(
        (row.sequence_id, row.part or 0)
        for row in place_pieces(pieces, 16, "part").collect()
    )
    assert [phase for _, phase in placed] == [0] * 30 + [1] * 30 + [2] * 30
    assert len(set(placed)) == len(dict(placed))


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(DataError, match=f"length {length} cannot be placed"):
        place_pieces(spark.createDataFrame([(3,), (length,)], "length int"), 16)
