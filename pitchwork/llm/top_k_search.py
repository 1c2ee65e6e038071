"""Exact top-k inner-product search over quantized vectors, using no-random-access (NRA) aggregation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pitchwork.errors import require_above, require_columns, require_integer
from pitchwork.llm.sorted_lists import SortedLists
from pitchwork.llm.storage import materialize
from pitchwork.llm.vectors import as_matrix, is_valid_vector
from pitchwork.operators.ranking import top_k

# Vector components per task: 4,096 candidates per shard and 65,536 queries per block at 64 dimensions.
SHARD_COMPONENTS = 2**18
BLOCK_COMPONENTS = 2**22

# Queries batched into one scan of the sorted lists, so that their bounds can be computed as matrix products.
QUERIES_PER_SCAN = 32

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 64,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, quantizing each component x to floor(scale * x).

    Returns ``query_id``, ``rank`` (1-based), the candidate's integer id and ``score``. Ties go to the smaller id, and a
    query with fewer than ``k`` candidates gets them all. ``skip_own_id`` excludes candidates with the query's id.

    Rows are dropped if their id is null, or their vector is null or empty, has a null or non-finite component, or has
    a quantized squared norm that could overflow 63 bits. Only vectors of the same dimension are compared.
    Duplicate candidates are retained; queries are deduplicated by id, keeping the lexicographically smallest vector.

    Candidates are partitioned into shards and queries into blocks. Each task searches one shard's sorted lists (see
    ``SortedLists``) for one block, and the per-shard results are merged. Nothing is broadcast, so both sides may be
    large.
    """
    require_integer("k", k)
    require_above("scale", scale)
    candidates = _materialize_with_row_ids(
        _quantize_vectors(candidates, scale, id_col, vector_col)
    )
    queries = _quantize_vectors(queries, scale, id_col, vector_col)
    queries = _materialize_with_row_ids(
        queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    num_shards = _estimate_partition_count(candidates, SHARD_COMPONENTS)
    num_blocks = _estimate_partition_count(queries, BLOCK_COMPONENTS)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block.num_rows or not shard.num_rows:
            return MATCH_SCHEMA.empty_table()
        shard = shard.take(pc.sort_indices(shard["id"]))
        candidate_ids = shard["id"].to_numpy()
        sorted_lists = SortedLists(as_matrix(shard["vector"], np.int64))
        matches = []
        for batch in query_block.combine_chunks().to_batches(QUERIES_PER_SCAN):
            query_ids = batch["id"].to_numpy()
            allowed = (query_ids[:, None] != candidate_ids) | (not skip_own_id)
            query_indices, candidate_indices, scores = sorted_lists.top(
                as_matrix(batch["vector"], np.int64), allowed, k
            )
            matches.append(
                pa.record_batch(
                    [
                        query_ids[query_indices],
                        candidate_ids[candidate_indices],
                        scores,
                    ],
                    MATCH_SCHEMA,
                )
            )
        return pa.Table.from_batches(matches).combine_chunks()

    dimension = array_size("vector").alias("length")
    query_blocks = queries.select(
        "*",
        dimension,
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    candidate_shards = candidates.select(
        "*",
        dimension,
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    keys = "length", "shard", "block"
    shard_matches = (
        query_blocks.groupBy(*keys)
        .cogroup(candidate_shards.groupBy(*keys))
        .applyInArrow(search_shard, from_arrow_schema(MATCH_SCHEMA))
    )
    top_matches = top_k(shard_matches, ["query_id"], [desc("score"), "id"], k, "rank")
    return top_matches.select("query_id", "rank", col("id").alias(id_col), "score")


def _quantize_vectors(
    vectors: DataFrame, scale: float, id_col: str, vector_col: str
) -> DataFrame:
    require_columns(vectors, [id_col, vector_col])
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_vectors = vectors.where(
        col(id_col).isNotNull()
        & is_valid_vector(vector_col)
        & (squared_norm_bound < 9.2e18)
    )
    quantized = transform(scaled, lambda x: floor(x))
    return valid_vectors.select(
        col(id_col).cast("long").alias("id"), quantized.alias("vector")
    )


def _materialize_with_row_ids(vectors: DataFrame) -> DataFrame:
    """Materialize with a unique ``serial`` partitioning key, so that even identical rows are distributed evenly."""
    return materialize(vectors.withColumn("serial", monotonically_increasing_id()))


def _estimate_partition_count(vectors: DataFrame, components_per_partition: int) -> int:
    return (
        vectors.agg(F.sum(array_size("vector"))).first()[0] or 0
    ) // components_per_partition + 1


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("serial"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
