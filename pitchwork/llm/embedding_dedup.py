"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pitchwork.errors import SettingsError, require_columns
from pitchwork.llm.components import local_connected_components, with_representatives
from pitchwork.llm.rows import (
    hint_shuffle_hash,
    digest,
    slice_batches,
    with_lookup_columns,
)
from pitchwork.llm.storage import Materializer, materialize, workspace
from pitchwork.llm.tiles import Block, compare_in_tiles
from pitchwork.llm.vectors import as_matrix, is_valid_vector

BUCKET_ROWS = 256
TILE_ROWS = 1024

# Every sketch is shuffled once per hash table. Process the tables in passes to bound disk usage.
TABLES_PER_PASS = 16

# Minimum sketch size in bits, and the fraction of the miss rate allocated to the sketch prefilter.
SKETCH_BITS = 192
SKETCH_MISS_SHARE = 0.1

# Dense clusters are detected from a sample. A cluster holding 1% of the vectors is almost certain to be found.
CLUSTER_SAMPLE_SIZE = 2048
MIN_CLUSTER_HITS = 8

CANDIDATES_SCHEMA = "node long, table int"
LINKS_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class Hyperplanes:
    """A set of ``tables`` independent LSH functions, each using the signs of ``bits`` random projections."""

    tables: int
    bits: int
    seed: int

    @classmethod
    def sized_for(
        cls, rows: int, threshold: float, miss_rate: float, seed: int
    ) -> "Hyperplanes":
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate`` for pairs at ``threshold``."""
        bits = max((rows // BUCKET_ROWS).bit_length(), 1)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), bits, seed
        )

    @property
    def sketched_tables(self) -> int:
        return math.ceil(SKETCH_BITS / self.bits)

    def codes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return _pack_hash_codes(self._sides(vectors, table))

    def sketches(self, vectors: np.ndarray) -> list[bytes]:
        """Pack each vector's sign bits from the first ``sketched_tables`` tables into a sketch.

        The Hamming distance between two sketches is roughly proportional to the angle between their vectors.
        """
        sign_bits = np.hstack(
            [self._sides(vectors, table) for table in range(self.sketched_tables)]
        )
        return list(map(bytes, np.packbits(sign_bits, axis=1)))

    def sketched_sides(self, sketches: list[bytes]) -> np.ndarray:
        """Unpack ``sketches`` into sign bits indexed by vector, table and hyperplane."""
        packed = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        return np.unpackbits(
            packed, axis=1, count=self.sketched_tables * self.bits
        ).reshape(len(packed), -1, self.bits)

    def sketch_tolerance(self, threshold: float, miss_rate: float) -> int:
        """Return the sketch Hamming distance that a pair at ``threshold`` exceeds with probability <= ``miss_rate``."""
        num_bits = self.sketched_tables * self.bits
        mismatch_prob = math.acos(threshold) / math.pi
        tail_prob = 0.0
        for distance in range(num_bits, 0, -1):
            tail_prob += (
                math.comb(num_bits, distance)
                * mismatch_prob**distance
                * (1 - mismatch_prob) ** (num_bits - distance)
            )
            if tail_prob > miss_rate:
                return distance
        return 0

    def _sides(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (
            vectors
            @ np.random.default_rng([self.seed, table]).standard_normal(
                (vectors.shape[1], self.bits)
            )
            > 0
        )


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold`` and group them into connected components.

    Similarity is computed in double precision, and pairs below the threshold are never linked. A pair exactly at the
    threshold is missed with probability ``miss_rate`` regardless of input size; more similar pairs are missed far
    less often.

    Returns every input row with ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest
    id in its component) and ``kept`` (whether that is the row's own id), overwriting existing columns of those names.
    Vectors that are null, empty or all zero, or that contain a null or non-finite element, are never linked. Vectors
    of different dimensions are never linked to each other. Rows with null or duplicate ids are still processed, so a
    repeated row counts as an ordinary exact duplicate.

    The hash tables hold compact sketches whose size does not depend on the vector dimension. A full vector is shuffled
    only to buckets where its sketch is close to another sketch.

    Links are counted where they are found, without emitting a row per pair. Exact duplicates are hashed as one weighted
    vector. Vectors within half the threshold angle of a dense cluster's centre are all linked by the triangle
    inequality, so they are compared only with vectors outside that cluster.
    """
    require_columns(vectors, [id_col, vector_col])
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise SettingsError(
            f"threshold and miss_rate must lie between 0 and 1, got {threshold!r} and {miss_rate!r}"
        )
    dedup_key = when(
        is_valid_vector(vector_col) & exists(vector_col, lambda x: x != 0),
        digest(vector_col),
    )
    keyed_vectors = vectors.select(
        dedup_key.alias("key"), col(id_col).alias("id"), col(vector_col).alias("vector")
    )
    aggregations = (
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )

    with workspace(vectors.sparkSession) as materializer:
        distinct_vectors = (
            keyed_vectors.filter("key IS NOT NULL").groupBy("key").agg(*aggregations)
        )
        distinct_vectors = materializer(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        edges = _find_links(distinct_vectors, threshold, miss_rate, seed, materializer)
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = (
            distinct_vectors.drop("vector")
            .join(link_counts, "node", "left")
            .fillna(0, "links")
        )
        nodes = materialize(with_representatives(nodes, edges, materializer))

    def build_output_columns(match: Column) -> dict[str, Column]:
        component_id = coalesce(match["component_id"], id_col)
        return {
            "n_links": coalesce(match["links"] + match["copies"] - 1, lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col(id_col)),
        }

    return with_lookup_columns(vectors, dedup_key, nodes, build_output_columns)


def _find_links(
    distinct_vectors: DataFrame,
    threshold: float,
    miss_rate: float,
    seed: int,
    materializer: Materializer,
) -> DataFrame:
    """Return rows with a ``node``, a ``root`` it is connected to, and a partial count of its ``links``."""
    planes = Hyperplanes.sized_for(
        distinct_vectors.count(), threshold, (1 - SKETCH_MISS_SHARE) * miss_rate, seed
    )
    # The epsilon prevents rounding error from placing a pair just below the threshold in the same cluster.
    cluster_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    centres = _find_cluster_centres(distinct_vectors, cluster_threshold)
    node_vectors = distinct_vectors.select("node", "copies", "vector")
    schema = StructType(
        [
            *node_vectors.schema,
            *StructType.fromDDL("family long, sketch binary, codes array<long>"),
        ]
    )
    hashed = node_vectors.mapInArrow(
        lambda batches: _hash_vectors(batches, planes, centres, cluster_threshold),
        schema,
    )
    hashed = materializer(hashed.withColumn("length", array_size("vector")))

    cluster_members = hashed.filter("family IS NOT NULL")
    clusters = cluster_members.groupBy("family").agg(
        F.min("node").alias("root"), F.sum("copies").alias("crowd_rows")
    )
    link_dfs = [
        cluster_members.join(broadcast(clusters), "family").selectExpr(
            "node", "root", "crowd_rows - copies AS links"
        )
    ]
    tolerance = planes.sketch_tolerance(threshold, SKETCH_MISS_SHARE * miss_rate)
    prefilter = partial(_filter_by_sketch, planes=planes, tolerance=tolerance)
    verify = partial(_verify_candidates, planes=planes, threshold=threshold)
    for first_table in range(0, planes.tables, TABLES_PER_PASS):
        tables = sequence(
            lit(first_table), lit(min(first_table + TABLES_PER_PASS, planes.tables) - 1)
        )
        sketches = _explode_buckets(hashed, tables, "sketch")
        candidates = compare_in_tiles(
            sketches, prefilter, CANDIDATES_SCHEMA, lit(TILE_ROWS), materializer
        )
        candidate_vectors = hashed.join(
            hint_shuffle_hash(
                candidates.groupBy("node").agg(collect_set("table").alias("tables"))
            ),
            "node",
        )
        bucket_members = _explode_buckets(
            materializer(candidate_vectors), col("tables"), "copies", "vector"
        )
        link_dfs.append(
            materializer(
                compare_in_tiles(
                    bucket_members, verify, LINKS_SCHEMA, lit(TILE_ROWS), materializer
                )
            )
        )
    return reduce(DataFrame.unionByName, link_dfs)


def _explode_buckets(hashed: DataFrame, tables: Column, *columns: str) -> DataFrame:
    """Return one row per node and hash table in ``tables``, with the node's ``bucket`` in that table."""
    bucket = struct("table", col("codes")[col("table")].alias("code"), "length")
    return hashed.withColumn("table", explode(tables)).select(
        bucket.alias("bucket"), "family", "node", *columns
    )


def _pack_hash_codes(sides: np.ndarray) -> np.ndarray:
    return sides @ (1 << np.arange(sides.shape[1]))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _find_cluster_centres(
    distinct_vectors: DataFrame, cluster_threshold: float
) -> dict[int, np.ndarray]:
    """Return the centres of dense clusters in a sample, keyed by vector dimension.

    At most ``CLUSTER_SAMPLE_SIZE / MIN_CLUSTER_HITS`` centres are returned.
    """
    samples = defaultdict(list)
    centres = defaultdict(list)
    for (vector,) in (
        distinct_vectors.orderBy("key")
        .select("vector")
        .limit(CLUSTER_SAMPLE_SIZE)
        .collect()
    ):
        samples[len(vector)].append(vector)
    for dim, sample in samples.items():
        vectors = _rescale_vectors(np.array(sample, np.float64))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        is_similar = vectors @ vectors.T >= cluster_threshold
        while (neighbour_counts := is_similar.sum(axis=1)).max() >= MIN_CLUSTER_HITS:
            member_indices = np.flatnonzero(is_similar[neighbour_counts.argmax()])
            centres[dim].append(vectors[member_indices].mean(axis=0))
            is_similar[:, member_indices] = is_similar[member_indices] = False
    return {dim: np.array(dim_centres) for dim, dim_centres in centres.items()}


def _hash_vectors(
    batches: Iterator[pa.RecordBatch],
    planes: Hyperplanes,
    centres: dict[int, np.ndarray],
    cluster_threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Add each vector's cluster id (``family``, null if unclustered), sketch, and hash code for every table."""
    for batch in slice_batches(batches, TILE_ROWS):
        dims = pc.list_value_length(batch["vector"])
        for dim in pc.unique(dims).to_pylist():
            rows = batch.filter(pc.equal(dims, dim))
            vectors = _rescale_vectors(as_matrix(rows["vector"]))
            cluster_ids = pa.nulls(len(vectors), pa.int64())
            if dim in centres:
                is_similar = (
                    _cosine_similarities(vectors, centres[dim]) >= cluster_threshold
                )
                cluster_ids = pa.array(
                    dim * CLUSTER_SAMPLE_SIZE + is_similar.argmax(axis=1),
                    mask=~is_similar.any(axis=1),
                )
            codes = np.column_stack(
                [planes.codes(vectors, table) for table in range(planes.tables)]
            )
            sketched_rows = rows.append_column("family", cluster_ids).append_column(
                "sketch", pa.array(planes.sketches(vectors))
            )
            yield sketched_rows.append_column("codes", pa.array(list(codes)))


def _find_new_pairs(
    block: Block, is_similar: np.ndarray, codes_by_table: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of similar pairs in ``block.wanted``, excluding pairs whose codes match in an earlier table."""
    left, right = np.nonzero(block.wanted & is_similar)
    src, dst = block.left[left], block.right[right]
    for codes in islice(codes_by_table, block.rows["bucket"][0]["table"].as_py()):
        if not len(src):
            break
        codes_differ = codes[src] != codes[dst]
        src, dst = src[codes_differ], dst[codes_differ]
    return src, dst


def _filter_by_sketch(block: Block, planes: Hyperplanes, tolerance: int) -> pa.Table:
    """Return the nodes of a block's new candidate pairs whose sketches are within Hamming distance ``tolerance``."""
    sign_bits = planes.sketched_sides(block.rows["sketch"].to_pylist())
    signs = 2 * sign_bits.reshape(len(sign_bits), -1).astype(np.float32) - 1
    is_similar = (
        signs[block.left] @ signs[block.right].T >= signs.shape[1] - 2 * tolerance
    )
    candidates = block.rows.take(
        np.union1d(
            *_find_new_pairs(
                block, is_similar, map(_pack_hash_codes, sign_bits.swapaxes(0, 1))
            )
        )
    )
    return pa.table(
        {
            "node": candidates["node"],
            "table": pc.struct_field(candidates["bucket"], "table"),
        }
    )


def _verify_candidates(block: Block, planes: Hyperplanes, threshold: float) -> pa.Table:
    """Verify a block's pairs by exact cosine similarity and return each linked node's local root and link count.

    A pair is counted only in the first table where it shares a bucket.
    """
    vectors = _rescale_vectors(as_matrix(block.rows["vector"]))
    is_similar = (
        _cosine_similarities(vectors[block.left], vectors[block.right]) >= threshold
    )
    src, dst = _find_new_pairs(
        block,
        is_similar,
        (planes.codes(vectors, table) for table in range(planes.tables)),
    )
    nodes = block.rows["node"].to_numpy()
    copies = block.rows["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = nodes[local_connected_components(len(nodes), src, dst)]
    return pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)
