"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

PartEnum signatures (``partenum``) guarantee that any two similar texts share a candidate bucket (``neighbourhoods``).
Within each bucket, intersection sizes are computed exactly on 64-bit shingle hashes.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width has one
shingle. A null text or one without words has no shingles and matches nothing. Every row counts as a document, even
if its id is null or duplicated, and duplicate rows are treated like any other exact duplicate.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from pitchwork.errors import SettingsError, require_columns, require_integer
from pitchwork.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
    with_representatives,
)
from pitchwork.llm.neighbourhoods import find_neighbourhoods
from pitchwork.llm.partenum import hash_shingles
from pitchwork.llm.rows import (
    hint_shuffle_hash,
    digest,
    unique_column_name,
    slice_batches,
    encode_utf8,
)
from pitchwork.llm.storage import Materializer, materialize, workspace
from pitchwork.llm.tiles import Block, compare_in_tiles
from pitchwork.operators.skew import spread

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Texts compared per task: per slice in the first pass over a large bucket, and per tile afterwards.
SLICE_ROWS = 128
TILE_ROWS = 512
SHINGLES_PER_TILE = 1_000_000
COLUMNS_PER_PRODUCT = 4096


def jaccard_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if their sets of ``width``-word shingles have a similarity of at least ``threshold``.
    """
    groups = _group_documents(docs, threshold, width, id_col, text_col)
    return groups.select(col("id").alias(id_col), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_groups`` component, deduplicating on id and text."""
    key_col = unique_column_name(docs, "row")
    representatives = (
        _group_documents(docs, threshold, width, id_col, text_col)
        .filter("leads")
        .select(struct("key", "id").alias(key_col))
    )
    join_key = struct(
        digest(encode_utf8(text_col)).alias("key"), col(id_col).alias("id")
    )
    # Cast to the stored key's exact type (all fields nullable) so the deduplication and join share one shuffle.
    keyed_docs = docs.withColumn(
        key_col, join_key.cast(representatives.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(hint_shuffle_hash(representatives.distinct()), key_col)
        .drop(key_col)
    )


def similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all pairs of distinct texts that meet ``threshold``, as ``left_id``, ``right_id`` and ``similarity``.

    Exact duplicates are represented by their smallest id. A group of n near duplicates produces about n * n / 2
    pairs, so prefer ``jaccard_groups`` unless the pairs themselves are needed.
    """
    ratio = _to_fraction(threshold)

    def compare_block(block: Block) -> pa.Table:
        left_indices, right_indices, similarity = _find_block_pairs(block, ratio)
        text_refs = (
            block.rows.select(["id", "node"])
            .combine_chunks()
            .to_batches()[0]
            .to_struct_array()
        )
        return pa.table(
            {
                "one": text_refs.take(left_indices),
                "other": text_refs.take(right_indices),
                "similarity": similarity,
            }
        )

    with workspace(docs.sparkSession) as store:
        _, _, candidates = _find_candidates(docs, ratio, width, id_col, text_col, store)
        ref_type = (
            f"struct<id: {docs.schema[id_col].dataType.simpleString()}, node: long>"
        )
        schema = f"one {ref_type}, other {ref_type}, similarity double"
        ungrouped = candidates.withColumn("family", lit(None).cast("long"))
        matches = compare_in_tiles(
            ungrouped, compare_block, schema, _rows_per_task(TILE_ROWS), store
        )
        pairs = matches.withColumns(
            {"one": least("one", "other"), "other": greatest("one", "other")}
        )
        return materialize(
            pairs.distinct().selectExpr(
                "one.id AS left_id", "other.id AS right_id", "similarity"
            )
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise SettingsError(
            f"threshold must be above 0 and at most 1, got {threshold!r}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _group_documents(
    docs: DataFrame, threshold: float, width: int, id_col: str, text_col: str
) -> DataFrame:
    ratio = _to_fraction(threshold)
    with workspace(docs.sparkSession) as store:
        sizes, nodes, candidates = _find_candidates(
            docs, ratio, width, id_col, text_col, store
        )
        groups = store(
            with_representatives(
                nodes, _find_spanning_edges(candidates, ratio, store), store
            ).drop("id")
        )
        component_id = coalesce("component_id", "id")
        is_representative = coalesce("leads", lit(True)) & component_id.eqNullSafe(
            col("id")
        )
        return materialize(
            sizes.join(groups, "key", "left").withColumns(
                {"component_id": component_id, "leads": is_representative}
            )
        )


def _find_candidates(
    docs: DataFrame,
    threshold: Fraction,
    width: int,
    id_col: str,
    text_col: str,
    store: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the shingle count per row, a ``node`` per distinct text, and bucket members with their shingle sets."""
    require_columns(docs, [id_col, text_col])
    require_integer("width", width)
    text = encode_utf8(text_col)
    text_hash = col("key.high").alias("owner")
    texts = spread(
        docs.select(
            digest(text).alias("key"), col(id_col).alias("id"), text.alias("text")
        )
    )
    sizes = store(_count_shingles(texts, width))
    n_rows, n_shingles = sizes.agg(
        count("*"), coalesce(F.sum("n_shingles"), lit(0))
    ).first()
    nodes = sizes.filter("n_shingles > 0").groupBy("key").agg(F.min("id").alias("id"))
    nodes = store(nodes.withColumn("node", monotonically_increasing_id()))

    memberships = find_neighbourhoods(
        texts.select(text_hash, "text"), n_rows, n_shingles, width, threshold
    )
    memberships = store(
        memberships.select("owner", struct("band", "leader").alias("bucket"))
    )
    shared_buckets = store(
        memberships.groupBy("bucket")
        .agg(count("*").alias("bucket_rows"))
        .filter("bucket_rows > 1")
    )
    memberships = store(
        memberships.join(shared_buckets, "bucket").join(
            nodes.select("*", text_hash), "owner"
        )
    )
    shingle_sets = store(_build_shingle_sets(texts, memberships, width))
    return (
        sizes,
        nodes,
        shingle_sets.join(
            hint_shuffle_hash(
                memberships.select("bucket", "bucket_rows", "node", "id")
            ),
            "node",
        ),
    )


def _count_shingles(texts: DataFrame, width: int) -> DataFrame:
    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = [
                len(hash_shingles(text, width)) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"key": batch["key"], "id": batch["id"], "n_shingles": counts}
            )

    return texts.mapInArrow(
        compute_counts,
        StructType([*texts.drop("text").schema, StructField("n_shingles", LongType())]),
    )


def _build_shingle_sets(texts: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """Shingle each node in ``places``. Adding the id to the join key picks one copy of each text and avoids skew."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                hash_shingles(text, width).tobytes()
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_sets})

    join_key = struct("key", "id").alias("row")
    candidate_texts = (
        texts.select(join_key, "text")
        .join(hint_shuffle_hash(places.select(join_key, "node").distinct()), "row")
        .drop("row")
    )
    return candidate_texts.dropDuplicates(["node"]).mapInArrow(
        shingle_batches, "node long, shingles binary"
    )


def _rows_per_task(max_rows: int) -> Column:
    return least(ceil(SHINGLES_PER_TILE / F.pow(lit(2), "bucket.band")), lit(max_rows))


def _find_spanning_edges(
    candidates: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return a reduced edge set with the same connected components as the full similarity graph.

    Small buckets are compared in a single pass. Large buckets are first hash-partitioned into slices with two
    different salts, which usually connects most of their texts. Only pairs that are still unconnected are then compared.
    """
    build_forest = partial(_spanning_forest, threshold=threshold)
    n_slices = ceil(col("bucket_rows") / _rows_per_task(SLICE_ROWS))
    salted = candidates.withColumn(
        "deal", explode(sequence(lit(1), least(n_slices, lit(2))))
    )
    sliced = salted.withColumn(
        "slice", pmod(xxhash64("node", "deal", "bucket"), n_slices)
    )
    edges = sliced.groupBy("bucket", "deal", "slice").applyInArrow(
        lambda rows: build_forest(Block.within(rows)), EDGE_SCHEMA
    )
    roots = connected_components(edges, store)
    unresolved = (
        candidates.filter(n_slices > 1)
        .join(roots, "node", "left")
        .withColumn("family", coalesce("root", "node"))
    )
    return roots.union(
        compare_in_tiles(
            unresolved, build_forest, EDGE_SCHEMA, _rows_per_task(TILE_ROWS), store
        )
    )


def _spanning_forest(block: Block, threshold: Fraction) -> pa.Table:
    """Return at most one edge per text, to its component root, however many similar pairs the block contains."""
    nodes = block.rows["node"].to_numpy()
    left_indices, right_indices, _ = _find_block_pairs(block, threshold)
    roots = nodes[local_connected_components(len(nodes), left_indices, right_indices)]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _find_block_pairs(
    block: Block, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the similarity of each candidate pair that meets the threshold."""
    shingle_sets = [
        np.frombuffer(shingles, np.uint64)
        for shingles in block.rows["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection = _intersection_sizes(np.concatenate(shingle_sets), sizes, block)
    union = sizes[block.left, None] + sizes[block.right] - intersection
    matches = np.nonzero(
        block.wanted
        & (intersection * threshold.denominator >= union * threshold.numerator)
    )
    return (
        block.left[matches[0]],
        block.right[matches[1]],
        intersection[matches] / union[matches],
    )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, block: Block
) -> np.ndarray:
    """Compute intersection sizes by multiplying incidence matrices with a column per shingle in two or more sets."""
    order = np.argsort(shingles)
    is_run_start = np.concatenate([[True], np.diff(shingles[order]) != 0])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros(block.wanted.shape, np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, COLUMNS_PER_PRODUCT):
        chunk = slice(*columns.searchsorted([start, start + COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sizes), min(COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += (incidence[block.left] @ incidence[block.right].T).astype(
            np.int64
        )
    return intersection
