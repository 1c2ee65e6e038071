"""Pack training and validation rows into dense blocks and aggregate over them deterministically."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from pitchwork.domain import TARGET
from pitchwork.errors import SettingsError, require_integer
from pitchwork.functions.predictions import squared_deviations
from pitchwork.functions.sql import case_when, aliased_columns
from pitchwork.session import checkpointed

# Starting from one shard of MIN_SHARD_ROWS rows, shard count and size grow at the same rate up to COMMON_SHARDS.
# Beyond that, shards are added only to keep every block small enough for one task's memory.
MIN_SHARD_ROWS = 2000
MAX_SHARD_ROWS = 250_000
COMMON_SHARDS = 8

# Maximum number of partial sums merged at each node of the aggregation tree.
FAN_IN = 32

# Records per serialized piece of a block. Spark sends thousands of rows to Python per Arrow batch, so pieces must be
# small to keep a batch well below the size of a block.
PIECE_ROWS = 8

_PIECE_SCHEMA = "block int, features binary, targets binary"
_PARTIAL_SCHEMA = "key string, shard int, vector binary"
_PARTIAL_ARROW = pa.schema(
    [("key", pa.string()), ("shard", pa.int32()), ("vector", pa.binary())]
)

SplitSizes = Mapping[tuple[str, str], Row]


class Block(NamedTuple):
    """One shard of a split: a feature matrix with one row per record, and the corresponding targets."""

    population: str
    split: str
    shard: int
    features: np.ndarray
    targets: np.ndarray


def compute_split_stats(records: DataFrame, target: str = TARGET) -> SplitSizes:
    """Compute ``rows``, ``target_mean`` and the target's ``squared_deviations`` per population and split."""
    aggs = aliased_columns(
        rows="count(*)",
        target_mean=f"avg({target})",
        squared_deviations=squared_deviations(target),
    )
    return {
        (row.population, row.split): row
        for row in records.groupBy("population", "split").agg(*aggs).collect()
    }


def shard_count(rows: int, asked: int | None = None) -> int:
    """Return ``asked``, or a shard count based only on ``rows`` so that training is reproducible on any cluster."""
    min_shards = math.ceil(rows / MAX_SHARD_ROWS)
    if asked is None:
        return max(
            min(math.ceil(math.sqrt(rows / MIN_SHARD_ROWS)), COMMON_SHARDS), min_shards
        )
    require_integer("shards", asked)
    if asked < min_shards:
        raise SettingsError(
            f"{rows} rows need at least {min_shards} shards to fit into memory, got {asked}"
        )
    return asked


class Blocks:
    """The training and validation rows of every population, packed for repeated passes.

    Test rows are never packed, so they cannot leak into training. The blocks are checkpointed to the shared
    folder and cached; use the object as a context manager to unpersist them. They are packed and streamed in
    small pieces, so a task never holds more than one copy of one block.
    """

    def __init__(self, rows: DataFrame, sizes: SplitSizes, shards: int | None = None):
        """Pack ``rows``: ``population``, ``split``, ``features`` and ``target`` (the last two both float or both double).

        ``shards`` overrides the shard count for each population's training rows.
        """
        self.sizes = {key: size for key, size in sizes.items() if size.split != "test"}
        self.shards = {
            key: shard_count(size.rows, shards if size.split == "train" else None)
            for key, size in self.sizes.items()
        }
        self._dtype = (
            np.float32 if dict(rows.dtypes)["target"] == "float" else np.float64
        )
        self._most_shards = max(self.shards.values(), default=1)
        # Blocks are assigned to partitions round-robin, so numbering them by size balances the load across tasks.
        keys_by_size = sorted(self.shards, key=lambda key: (-self.sizes[key].rows, key))
        self._names = [
            (*key, shard) for key in keys_by_size for shard in range(self.shards[key])
        ]
        num_full_blocks = (
            sum(size.rows for size in self.sizes.values()) // MAX_SHARD_ROWS
        )
        num_partitions = max(
            self._most_shards,
            min(num_full_blocks, rows.sparkSession.sparkContext.defaultParallelism),
        )
        sharded_df = _assign_shards(
            rows.filter("split != 'test'"), self._names
        ).repartitionById(num_partitions, "block")
        # Sort by block and digest. Spark sorts much faster when the leading sort key has few ties.
        sort_prefix = expr("shiftleft(bigint(block), 32) + shiftright(digest, 32)")
        packed_df = sharded_df.sortWithinPartitions(sort_prefix, "digest").mapInArrow(
            _pack, _PIECE_SCHEMA
        )
        self._pieces = checkpointed(packed_df).cache()
        row_count_agg = aliased_columns(
            rows=f"sum(octet_length(targets)) div {np.dtype(self._dtype).itemsize}"
        )
        self._lengths = dict(
            self._pieces.groupBy("block").agg(*row_count_agg).collect()
        )

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._pieces.unpersist()

    def total(
        self, map_func: Callable[[Block], Iterable[tuple[str, np.ndarray]]]
    ) -> dict[str, np.ndarray]:
        """Apply ``map_func`` to every block in one Spark job and sum the resulting vectors by key.

        The tree aggregation has a fixed order based on shard number, so the result does not depend on task
        completion order or retries. Each node merges at most ``FAN_IN`` vectors per key.
        """
        dtype = self._dtype
        block_keys = self._names
        row_counts = self._lengths

        def compute_partials(
            block_id: int, pieces: Iterable[pa.RecordBatch]
        ) -> pa.RecordBatch:
            block = Block(
                *block_keys[block_id], *_unpack(pieces, row_counts[block_id], dtype)
            )
            partials = [
                _make_partial_row(key, block.shard, vector)
                for key, vector in map_func(block)
            ]
            return pa.RecordBatch.from_pylist(partials, _PARTIAL_ARROW)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, pieces in groupby(
                _split_at_block_boundaries(batches),
                lambda batch: batch["block"][0].as_py(),
            ):
                yield compute_partials(block_id, pieces)

        partials = self._pieces.mapInArrow(process_partition, _PARTIAL_SCHEMA)
        shards_per_branch = 1
        while self._most_shards > shards_per_branch * FAN_IN:
            shards_per_branch *= FAN_IN
            partials = partials.groupBy(
                "key", *aliased_columns(branch=f"shard div {shards_per_branch}")
            ).applyInArrow(_merge_partials, _PARTIAL_SCHEMA)
        return _sum_by_key(partials.toArrow())


def _assign_shards(rows: DataFrame, names: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Assign each distinct row to a shard by hash, distributing its duplicates round-robin over subsequent shards.

    ``block`` is the index of the row's (population, split, shard) in ``names``.
    """
    key = "population || '/' || split"
    first_block_ids = {
        f"{population}/{split}": str(block_id - shard)
        for block_id, (population, split, shard) in enumerate(names)
    }
    shard_counts = {
        block_id - shard: str(shard + 1) for block_id, (_, _, shard) in enumerate(names)
    }
    missing_size_error = "int(raise_error('a split has rows but no measured size'))"
    keyed_df = rows.select(
        *aliased_columns(
            first_block=case_when(key, first_block_ids, missing_size_error)
        ),
        "features",
        "target",
    )
    distinct_df = keyed_df.groupBy("first_block", "features", "target").agg(
        *aliased_columns(total="count(*)")
    )
    hashed_df = distinct_df.select(
        "*",
        *aliased_columns(
            width=case_when("first_block", shard_counts, "1"),
            digest="xxhash64(features, target)",
        ),
    )
    exploded_df = hashed_df.selectExpr(
        "*", "explode(sequence(0, int(least(total, width)) - 1)) AS turn"
    )
    assignment_cols = aliased_columns(
        block="first_block + int((pmod(digest, width) + turn) % width)",
        copies="(total - turn + width - 1) div width",
    )
    return exploded_df.select("features", "target", "digest", *assignment_cols)


def _split_at_block_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_at_block_boundaries(batches):
        copies = batch["copies"].to_numpy()
        arrays = (
            batch["features"].flatten().to_numpy().reshape(len(batch), -1),
            batch["target"].to_numpy(),
        )
        features, targets = (
            _to_binary_pieces(np.repeat(values, copies, axis=0)) for values in arrays
        )
        block_ids = pa.repeat(batch["block"][0], len(targets))
        yield pa.record_batch(
            {"block": block_ids, "features": features, "targets": targets}
        )


def _to_binary_pieces(values: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one element per ``PIECE_ROWS`` rows."""
    offsets = np.append(
        np.arange(0, values.nbytes, PIECE_ROWS * values[0].nbytes), values.nbytes
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _from_binary_pieces(pieces: pa.Array, dtype: type) -> np.ndarray:
    """Return a zero-copy NumPy view of the values in consecutive pieces."""
    _, offsets, data = pieces.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(pieces.type) else np.int32
    )
    return np.frombuffer(
        data[offsets[pieces.offset] : offsets[pieces.offset + len(pieces)]], dtype
    )


def _unpack(
    pieces: Iterable[pa.RecordBatch], rows: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    features = None
    targets = np.empty(rows, dtype)
    end = 0
    for batch in pieces:
        batch_targets = _from_binary_pieces(batch["targets"], dtype)
        batch_features = _from_binary_pieces(batch["features"], dtype).reshape(
            len(batch_targets), -1
        )
        if features is None:
            features = np.empty((rows, batch_features.shape[1]), dtype)
        start, end = end, end + len(batch_targets)
        features[start:end], targets[start:end] = batch_features, batch_targets
    return features, targets


def _make_partial_row(key: str, shard: int, vector: np.ndarray) -> dict:
    return {
        "key": key,
        "shard": shard,
        "vector": np.asarray(vector, np.float64).tobytes(),
    }


def _sum_by_key(partials: pa.Table) -> dict[str, np.ndarray]:
    sums: dict[str, np.ndarray] = {}
    for partial in partials.sort_by("shard").to_pylist():
        sums[partial["key"]] = sums.get(partial["key"], 0) + np.frombuffer(
            partial["vector"]
        )
    return sums


def _merge_partials(partials: pa.Table) -> pa.Table:
    first_shard = min(partials["shard"].to_pylist())
    sums = [
        _make_partial_row(key, first_shard, vector)
        for key, vector in _sum_by_key(partials).items()
    ]
    return pa.Table.from_pylist(sums, _PARTIAL_ARROW)
