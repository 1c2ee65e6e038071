import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from pitchwork.llm import components
from pitchwork.llm.storage import WRITE_SETTINGS, workspace
from pitchwork.llm.tiles import compare_in_tiles
from pitchwork.sources.files import exists
from tests.llm import brute_force
from tests.support import assert_same_rows


def test_connected_components_on_graph_too_large_for_one_task(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
    rng, nodes = random.Random(0), list(range(300))
    rng.shuffle(nodes)
    path_edges = list(zip(nodes[:60], nodes[1:61]))
    star_edges = [(nodes[70], node) for node in nodes[70:170]]
    edges = (
        path_edges + star_edges + [tuple(rng.sample(nodes[170:], 2)) for _ in range(60)]
    )
    rng.shuffle(edges)
    expected = [
        pair
        for pair in enumerate(brute_force.component_ids(range(300), edges))
        if pair[0] != pair[1]
    ]
    with workspace(spark) as store:
        edges_df = spark.createDataFrame(edges * 2, components.EDGE_SCHEMA)
        assert_same_rows(components.connected_components(edges_df, store), expected)


def test_tiles_cover_each_pair_once_and_have_bounded_size(spark):
    rows = [
        (0, node, 7 if node < 200 else 8 if node < 210 else None) for node in range(230)
    ]
    rows += [(1, node, 7) for node in range(50)] + [
        (2, 1, None),
        (2, 2, None),
        (3, 1, None),
    ]

    def list_pairs(block) -> pa.Table:
        left, right = np.nonzero(block.wanted)
        nodes = block.rows["node"].to_numpy()
        low, high = np.sort(
            [nodes[block.left[left]], nodes[block.right[right]]], axis=0
        )
        return pa.table(
            {"low": low, "high": high, "block_rows": np.full(len(low), len(nodes))}
        )

    with workspace(spark) as store:
        members_df = spark.createDataFrame(rows, "bucket int, node long, family long")
        schema = "low long, high long, block_rows long"
        actual = compare_in_tiles(
            members_df, list_pairs, schema, lit(16), store
        ).collect()
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (a[2] is None or a[2] != b[2])
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert max(row.block_rows for row in actual) < 50


def test_workspace_deletes_tables_and_restores_settings_on_exit(spark):
    original_settings = [spark.conf.get(name) for name in WRITE_SETTINGS]
    with workspace(spark) as store:
        path = store(spark.range(3)).inputFiles()[0]
        assert exists(spark, path)
    assert not exists(spark, path)
    assert [spark.conf.get(name) for name in WRITE_SETTINGS] == original_settings
