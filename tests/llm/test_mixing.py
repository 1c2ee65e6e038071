import random
from collections import Counter

import pytest

from pitchwork.errors import DataError, SettingsError
from pitchwork.llm import mixing
from pitchwork.llm.mixing import Curriculum, plan_mix, allocate_budget, training_order
from pitchwork.llm.rows import word_count
from tests.llm import made_up
from tests.support import assert_same_rows


def make_documents_with_size(spark, rows):
    return made_up.documents(spark, rows).withColumn("size", word_count("text"))


def test_redistributes_excess_budget_from_capped_sources():
    targets = allocate_budget(
        100,
        {"a": 3, "b": 2, "c": 1, "d": 1},
        {"a": 10, "b": 40, "c": 99, "d": 99, "e": 99},
    )
    assert targets == {"a": 10, "b": 40, "c": 25, "d": 25, "e": 0}
    assert allocate_budget(100, {"a": 1, "b": 1}, {"a": 0, "b": 7}) == {"a": 0, "b": 7}


@pytest.mark.parametrize(
    "weights", [{"a": 1, "b": 2, None: 3}, {"a": 1, "b": 100}, {"a": 5}]
)
def test_sharpening_curriculum_preserves_average_weights(weights):
    shares = {
        source: share
        for source, (share, _) in Curriculum.sharpening(weights).demands().items()
    }
    assert shares == pytest.approx(
        {source: weight / sum(weights.values()) for source, weight in weights.items()}
    )


@pytest.mark.parametrize(
    ("times", "weights"),
    [
        ((0, 0.5), (1, 1)),
        ((0, 0, 1), (1, 1, 1)),
        ((0, 1), (1,)),
        ((0, 1), (1, -1)),
        ((0, 1), (0, 1)),
    ],
)
def test_rejects_invalid_curricula(times, weights):
    with pytest.raises(SettingsError):
        Curriculum(times, {"a": weights})


def test_training_order_follows_schedule(spark, many_tasks):
    source_expr = "if(id % 3 = 0, 'late', 'early') AS source"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", source_expr, "5 + id % 11 AS size"
    )
    curriculum = Curriculum(
        (0, 0.25, 0.75, 1), {"early": (1, 1, 0, 0), "late": (0, 0, 4, 4)}
    )
    samples = training_order(plan_mix(docs, curriculum)).collect()
    total_size = sum(row.size for row in samples)
    cumulative_sizes = Counter()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    for row in samples:
        cumulative_sizes[row.source] += row.size
        ramp = min(max(row.position - 0.25, 0), 0.5)
        assert cumulative_sizes.total() / total_size == pytest.approx(
            row.position, abs=0.002
        )
        assert cumulative_sizes["late"] / total_size == pytest.approx(
            ramp**2 + max(row.position - 0.75, 0), abs=0.002
        )
    assert {row.epoch for row in samples if row.source == "late"} == {0, 1}


def test_meets_targets_with_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            made_up.make_random_text(rng, rng.randint(1, 30)),
            rng.choice(["big"] * 8 + [None]),
        )
        for i in range(400)
    ]
    rows += [
        (400, "one two", "tiny"),
        (400, "one two", "tiny"),
        (None, "a b c", "big"),
        (401, None, "big"),
    ]
    rows += [
        (402, " \t", "blank"),
        (403, "never drawn", "unplanned"),
        (404, "long " * 50_000, "unplanned"),
    ]
    curriculum = Curriculum.sharpening({"big": 1, None: 1, "tiny": 3, "blank": 1})
    plan = plan_mix(
        make_documents_with_size(spark, rows), curriculum, budget=3012
    ).collect()

    targets = {"big": 1500, None: 1500, "tiny": 12, "blank": 0, "unplanned": 0}
    assert len(plan) == len(rows) and made_up.extra_columns_preserved(plan)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 15
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in plan
    )

    repartitioned_plan = plan_mix(
        make_documents_with_size(spark, rows[::-1]).repartition(5),
        curriculum,
        budget=3012,
    ).select("doc_id", "positions")
    assert_same_rows(
        repartitioned_plan, [(row.doc_id, row.positions) for row in plan], tolerance=0
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(DataError, match="more than 1"):
        mixing.get_distinct_sources(
            make_documents_with_size(spark, [(1, "x", "a"), (2, "y", "b")])
        )
