"""Connected components of a graph stored as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct, when

from pitchwork.llm.storage import Materializer

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def local_connected_components(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory.

    The graph has nodes 0..count-1 and undirected edges ``src[i]``-``dst[i]``.
    """
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Reduce undirected edges (``node``, ``root``) to one row per node, with its component's smallest node as ``root``.

    Root nodes have no row of their own. Each iteration contracts the edges within each partition, then hooks every
    node to its smallest neighbour and halves path lengths by pointer jumping (Liu and Tarjan, 2019), so even long
    chains converge quickly. A node's edges are only aggregated or joined, never collected, so its degree is unlimited.
    """
    edges = materializer(edges.select("node", "root"))
    while True:
        num_partitions = edges.count() // EDGES_PER_TASK + 1
        edges = materializer(
            edges.coalesce(num_partitions).mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = materializer(_hook_and_jump(edges, materializer))


def with_representatives(
    nodes: DataFrame, edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in the component of each row's ``node``, and a ``leads`` flag.

    ``leads`` marks exactly one node with that id as the component's representative. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null.
    """
    roots = connected_components(edges, materializer)
    nodes_with_roots = materializer(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    sort_key = struct(col("id").isNull().alias("nameless"), "id", "node")
    representatives = materializer(
        nodes_with_roots.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    output_columns = {
        "component_id": col("first.id"),
        "leads": col("first.node") == col("node"),
    }
    return (
        nodes_with_roots.join(representatives, "root")
        .withColumns(output_columns)
        .drop("root", "first")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["root"]]))
        if sum(chunk.shape[1] for chunk in buffer) >= EDGES_PER_TASK:
            yield _to_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    grouped_endpoints = edges.selectExpr(
        "stack(2, node, 1, root, 0) AS (end, is_node)"
    ).groupBy("end")
    degrees = grouped_endpoints.agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("times")
    )
    return degrees.filter("is_node = 1 AND times > 1").count() == 0


def _hook_and_jump(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and move every other edge to its endpoints' parents."""
    parents = materializer(edges.groupBy("node").agg(F.min("root").alias("parent")))
    edges_with_parents = edges.join(parents, "node").join(
        parents.toDF("root", "root_parent"), "root", "left"
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("root_parent", "root")
    updated_edges = edges_with_parents.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return updated_edges.filter("node != root").distinct()
