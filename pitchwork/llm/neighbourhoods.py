"""Candidate generation: group texts that share PartEnum signatures without enumerating pairs.

A text has almost as many signatures as words, and nearly all are unique to it. Signatures are therefore packed into
arrays and shuffled once, and only the shared ones are kept. All texts with a given signature join the neighbourhood
(candidate bucket) of its leader, the text with the lowest hash, so a text belongs to few neighbourhoods however many
signatures it shares.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from pitchwork.llm.partenum import hash_shingles, generate_signatures
from pitchwork.llm.rows import slice_batches
from pitchwork.session import SHUFFLE_PARTITIONS

# Sorting one shard uses about 250 MB of task memory.
SIGNATURES_PER_SHARD = 3_000_000
SIGNATURES_PER_FLUSH = 1_000_000

# A signature in about this many texts is a hot key, detected from a sample sized to contain SAMPLE_HITS of them.
HOT_HOLDERS = 200_000
SAMPLE_HITS = 50
MAX_HOT_SIGNATURES = 1_000_000

POSTING_DTYPE = np.dtype([("owner", "<i8"), ("band", "i1"), ("spare", "<i4")])
SHARED_SIGNATURES_SCHEMA = (
    "owner long, band byte, spare int, commonness int, leader long"
)


class HotSignatures(NamedTuple):
    """Signatures too frequent for one shard, sorted by key, each with an estimated document frequency and a leader."""

    keys: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray


def find_neighbourhoods(
    texts: DataFrame, rows: int, shingles: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return (``owner``, ``band``, ``leader``) rows such that any two similar texts share a band and leader.

    ``texts`` has ``owner`` (the text hash) and ``text`` (bytes); ``rows`` and ``shingles`` are its total counts.
    Prefix filtering drops up to ``spare`` of each text's most frequent signatures. This separates texts that share only
    boilerplate without losing matches: neither of two similar texts drops the rarest signature they share.
    """
    n_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_shards = max(shingles // SIGNATURES_PER_SHARD + 1, n_partitions)
    sign = partial(_iter_signature_batches, width=width, threshold=threshold)
    hot_signatures = _find_hot_signatures(texts, rows, sign)

    def shard_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, postings in sign(batches):
            keys = hashes.astype(np.uint32)
            shard = (hashes >> np.uint64(32)).astype(np.uint32) % n_shards
            shard[np.isin(keys, hot_signatures.keys)] = (
                TaskContext.get().partitionId() % n_shards
            )
            yield _pack_by_shard(
                shard.astype(np.min_scalar_type(n_shards)), keys=keys, holders=postings
            )

    def find_shared_in_shard(table: pa.Table) -> pa.Table:
        return _find_shared_signatures(
            _unpack_array(table["keys"], np.uint32),
            _unpack_array(table["holders"], POSTING_DTYPE),
            hot_signatures,
        )

    packed = texts.mapInArrow(
        shard_signatures, "shard long, keys binary, holders binary"
    )
    shared = packed.groupBy("shard").applyInArrow(
        find_shared_in_shard, SHARED_SIGNATURES_SCHEMA
    )
    signature_counts = shared.groupBy(*shared.columns).agg(
        count("*").alias("signatures")
    )
    frequency_window = Window.partitionBy("owner", "band").orderBy(
        desc("commonness"), desc("leader")
    )
    running_counts = signature_counts.withColumn(
        "so_far", F.sum("signatures").over(frequency_window)
    )
    return (
        running_counts.filter("so_far > spare")
        .select("owner", "band", "leader")
        .distinct()
    )


def _iter_signature_batches(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[tuple]:
    """Yield signature hashes and their postings in bounded batches. Duplicate texts are processed once per task."""
    seen, hashes, postings, n_buffered = set(), [], [], 0

    def build_batch() -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(hashes), np.repeat(
            np.array(postings, POSTING_DTYPE), list(map(len, hashes))
        )

    for batch in slice_batches(batches):
        for text_hash, text in zip(
            batch["owner"].to_pylist(), batch["text"].to_pylist()
        ):
            if text_hash in seen:
                continue
            seen.add(text_hash)
            for signatures in generate_signatures(
                hash_shingles(text, width), threshold
            ):
                hashes.append(signatures.hashes)
                postings.append((text_hash, signatures.band, signatures.spare))
                n_buffered += len(signatures.hashes)
            if n_buffered >= SIGNATURES_PER_FLUSH:
                yield build_batch()
                hashes, postings, n_buffered = [], [], 0
    if n_buffered:
        yield build_batch()


def _find_hot_signatures(texts: DataFrame, rows: int, sign: Callable) -> HotSignatures:
    """Detect hot signatures from a sample. Sampling only affects shard routing, so no postings are missed."""
    if rows < HOT_HOLDERS:
        return HotSignatures(*np.empty((3, 0), np.int64))

    def explode_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes, postings in sign(batches):
            yield pa.record_batch(
                {
                    "key": hashes.astype(np.uint32).astype(np.int64),
                    "owner": postings["owner"].copy(),
                }
            )

    fraction = min(SAMPLE_HITS / HOT_HOLDERS, 1.0)
    sample_by_key = (
        texts.sample(fraction, seed=0)
        .mapInArrow(explode_signatures, "key long, owner long")
        .groupBy("key")
    )
    estimates = sample_by_key.agg(
        (count("*") / fraction).alias("holders"), F.min("owner").alias("leader")
    )
    hot_keys = (
        estimates.filter(col("holders") >= HOT_HOLDERS)
        .orderBy(desc("holders"))
        .limit(MAX_HOT_SIGNATURES)
    )
    return HotSignatures(
        *(column.to_numpy() for column in hot_keys.toArrow().sort_by("key").columns)
    )


def _pack_by_shard(shard: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with that shard's elements of each array packed into a binary column."""
    order = np.argsort(shard, kind="stable")
    bounds = _run_bounds(shard[order])
    columns = {"shard": shard[order[bounds[:-1]]].astype(np.int64)}
    for name, values in arrays.items():
        offsets = (bounds * values.itemsize).astype(np.int32)
        data = values.take(order).view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.record_batch(columns)


def _unpack_array(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _find_shared_signatures(
    keys: np.ndarray, holders: np.ndarray, hot_signatures: HotSignatures
) -> pa.Table:
    """Return one row per posting of each shared signature, with its leader and log2-scale document frequency.

    Within a shard, signatures are identified by a 32-bit key. A hash collision only adds a false-positive candidate.
    """
    sorted_entries = np.sort(
        keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    )
    order = sorted_entries.astype(np.uint32)
    keys = (sorted_entries >> np.uint64(32)).astype(np.uint32)
    bounds = _run_bounds(keys)
    starts, counts, text_hashes = bounds[:-1], np.diff(bounds), holders["owner"][order]
    leaders, is_hot = np.minimum.reduceat(text_hashes, starts), np.isin(
        keys[starts], hot_signatures.keys
    )
    is_shared = is_hot | (leaders != np.maximum.reduceat(text_hashes, starts))

    shared_postings = holders.take(order[np.repeat(is_shared, counts)])
    starts, counts, leaders, is_hot = (
        values[is_shared] for values in (starts, counts, leaders, is_hot)
    )
    frequencies = counts.astype(float)
    hot_indices = hot_signatures.keys.searchsorted(keys[starts[is_hot]])
    frequencies[is_hot], leaders[is_hot] = (
        hot_signatures.holders[hot_indices],
        hot_signatures.leaders[hot_indices],
    )
    columns = {name: shared_postings[name].copy() for name in POSTING_DTYPE.names}
    columns |= {
        "commonness": np.repeat(np.frexp(frequencies)[1], counts),
        "leader": np.repeat(leaders, counts),
    }
    return pa.table(columns)
