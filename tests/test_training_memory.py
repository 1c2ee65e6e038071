"""Check that a training task keeps one copy of one block in memory, regardless of block and trial counts."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pitchwork.training import blocks as blocks_module
from pitchwork.training.blocks import Block, Blocks, compute_split_stats
from pitchwork.training.search import BatchSearch
from pitchwork.training.settings import Settings
from tests.support import session_settings


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_pack_streams_full_block_and_unpack_allocates_one_copy():
    batch_rows = 10_000
    num_features = 35
    num_batches = 25
    values = np.arange(batch_rows * num_features, dtype=np.float32)
    features = pa.ListArray.from_arrays(
        np.arange(batch_rows + 1) * num_features, values
    )
    batch = pa.record_batch(
        {
            "block": [0] * batch_rows,
            "copies": [1] * batch_rows,
            "features": features,
            "target": values[:batch_rows],
        }
    )
    block_bytes = num_batches * values.nbytes

    def pack_batches():
        return blocks_module._pack(iter([batch] * num_batches))

    assert measure_peak_bytes(lambda: sum(map(len, pack_batches()))) < 0.2 * block_bytes
    assert (
        measure_peak_bytes(
            lambda: blocks_module._unpack(
                pack_batches(), num_batches * batch_rows, np.float32
            )
        )
        < 1.25 * block_bytes
    )


@pytest.mark.parametrize(
    ("precision", "large_types"), [("float", "false"), ("double", "true")]
)
def test_blocks_preserve_row_order_across_arrow_batches(spark, precision, large_types):
    df = spark.range(900).selectExpr(
        "if(id % 2 = 0, 'wide', 'narrow') AS population",
        "if(id % 5 = 0, 'val', 'train') AS split",
        f"cast(if(id % 2 = 0, array(id % 400, 1, 2), array(id % 400)) AS array<{precision}>) AS features",
        f"{precision}(id % 400 + 7) AS target",
    )
    expected = {}
    distinct_df = (
        df.groupBy(df.columns)
        .count()
        .selectExpr("*", "xxhash64(features, target) AS digest")
    )
    for row in distinct_df.orderBy("digest").collect():
        for duplicate_index in range(row["count"]):
            shard = (row.digest + duplicate_index) % 3 if row.split == "train" else 0
            expected.setdefault(str((row.population, row.split, shard)), []).extend(
                [*row.features, row.target]
            )

    arrow_conf = {"maxRecordsPerBatch": "11", "useLargeVarTypes": large_types}
    with session_settings(
        spark,
        {
            f"spark.sql.execution.arrow.{name}": value
            for name, value in arrow_conf.items()
        },
    ):
        with Blocks(df, compute_split_stats(df, "target"), shards=3) as blocks:
            actual = blocks.total(
                lambda block: [(str(block[:3]), np.column_stack(block[3:]).ravel())]
            )
    assert {name: values.tolist() for name, values in actual.items()} == expected


def test_search_trials_do_not_copy_block():
    features = np.random.default_rng(0).normal(size=(100_000, 35)).astype(np.float32)
    targets = features[:, 0].copy()
    local_blocks = [
        Block("outfield", "train", 0, features, targets),
        Block("outfield", "val", 0, features[:9], targets[:9]),
    ]
    split_stats = SimpleNamespace(
        rows=len(targets), target_mean=0.0, squared_deviations=len(targets)
    )

    def map_blocks(map_fn):
        return dict(entry for block in local_blocks for entry in map_fn(block))

    blocks_stub = SimpleNamespace(
        sizes={block[:2]: split_stats for block in local_blocks}, total=map_blocks
    )
    search = BatchSearch((256, 512))
    base_settings = Settings("one", "outfield", epochs=1)
    assert (
        measure_peak_bytes(lambda: search.run(blocks_stub, [base_settings]))
        < 0.25 * features.nbytes
    )
