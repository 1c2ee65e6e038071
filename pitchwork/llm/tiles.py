"""Tiled pairwise comparison within buckets of any size, without materializing a row per pair."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pitchwork.llm.storage import Materializer


class Block(NamedTuple):
    """Rows to compare: row ``left[i]`` with row ``right[j]`` wherever the mask ``wanted[i, j]`` is true."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray
    wanted: np.ndarray

    @classmethod
    def within(cls, rows: pa.Table) -> "Block":
        indices = np.arange(rows.num_rows)
        return cls(rows, indices, indices, indices[:, None] < indices)

    @classmethod
    def between(cls, rows: pa.Table, is_left: np.ndarray) -> "Block":
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(~is_left)
        return cls(rows, left, right, np.ones((len(left), len(right)), bool))


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[Block], pa.Table],
    schema: str,
    tile_rows: Column,
    materializer: Materializer,
) -> DataFrame:
    """Call ``compare`` on blocks that together cover each pair of rows with the same ``bucket`` exactly once.

    Rows with the same ``family`` (a non-negative id, or null for none) are already known to match, so their pairs
    are skipped. A bucket with more than ``tile_rows`` rows (a limit that may depend on ``bucket``) is hash-partitioned
    into tiles of about that size, and each pair of tiles forms a block. The bucket's largest family gets dedicated
    tiles that are never compared with each other, so a large near-duplicate cluster has linear, not quadratic, cost.
    """
    family_counts = members.groupBy("bucket", "family").count()
    largest_family = F.max(when(col("family").isNotNull(), struct("count", "family")))
    largest_family_size = coalesce(col("largest.count"), lit(0))
    tile_counts = materializer(
        family_counts.groupBy("bucket")
        .agg(F.sum("count").alias("rows"), largest_family.alias("largest"))
        .filter(col("rows") > tile_rows)
        .select(
            "bucket",
            col("largest.family").alias("crowd"),
            ceil(largest_family_size / tile_rows).alias("crowd_tiles"),
            ceil((col("rows") - largest_family_size) / tile_rows).alias("other_tiles"),
        )
    )

    in_largest_family = coalesce(col("family") == col("crowd"), lit(False))
    node_hash = xxhash64("node")
    num_other_tiles = coalesce("other_tiles", lit(1))
    num_family_tiles = coalesce("crowd_tiles", lit(0))
    num_paired_tiles = when(in_largest_family, num_other_tiles).otherwise(
        num_other_tiles + num_family_tiles
    )
    tiled_members = members.join(tile_counts, "bucket", "left").select(
        *members.columns,
        when(in_largest_family, num_other_tiles + pmod(node_hash, num_family_tiles))
        .otherwise(pmod(node_hash, num_other_tiles))
        .alias("tile"),
        explode(
            when(num_paired_tiles > 0, sequence(lit(0), num_paired_tiles - 1))
        ).alias("partner"),
    )

    def compare_block(rows: pa.Table) -> pa.Table:
        low_tile = rows["low_tile"][0].as_py()
        high_tile = rows["high_tile"][0].as_py()
        block = (
            Block.within(rows)
            if low_tile == high_tile
            else Block.between(rows, rows["tile"].to_numpy() == low_tile)
        )
        family_ids = rows["family"].fill_null(-1).to_numpy()
        needs_comparison = (family_ids[block.left, None] != family_ids[block.right]) | (
            family_ids[block.right] < 0
        )
        return compare(block._replace(wanted=block.wanted & needs_comparison))

    block_keys = {
        "low_tile": least("tile", "partner"),
        "high_tile": greatest("tile", "partner"),
    }
    return (
        tiled_members.withColumns(block_keys)
        .drop("partner")
        .groupBy("bucket", *block_keys)
        .applyInArrow(compare_block, schema)
    )
