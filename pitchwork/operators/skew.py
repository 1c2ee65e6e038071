"""Join and repartitioning helpers for skewed data, where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pitchwork.functions.sql import aliased_columns
from pitchwork.session import checkpointed
from pitchwork.sources.tables import stage_table

SALT_COLUMN = "_salt"
ROWS_PER_TASK = 1_000_000

# Only the most frequent keys are salted. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# An input below this size is smaller than one Spark input split, and often has too few row groups to use all cores.
SMALL_INPUT_BYTES = 16 * 1024**2

# With these options, the Parquet file size approximates the in-memory size of the rows.
UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

# A lookup is broadcast without staging only if its input size times this factor is within the broadcast threshold.
COMPRESSION_MARGIN = 16


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to ``df`` from plan statistics, without running a job.

    The optimizer's estimate for ``df`` itself is not an upper bound, as it assumes one element per array.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame, margin: int = 1) -> bool:
    """Whether ``margin`` times all that ``df`` reads is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        margin * estimate_input_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_small(df: DataFrame) -> bool:
    return estimate_input_bytes(df) < SMALL_INPUT_BYTES


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work, round-robin or on the ``by`` columns.

    Large inputs are returned unchanged.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *by)
        if is_small(df)
        else df
    )


def sample_fraction() -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, 1000 / ROWS_PER_TASK)


def compute_key_sizes(
    facts: DataFrame, counted: Sequence[str], estimated: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute ``total_rows`` for two sets of key columns in a single pass over the fact table.

    Counts for the ``counted`` keys are exact. The ``estimated`` keys may have very high cardinality, so they are
    sampled: their counts are only as accurate as :func:`salt_hot_keys` requires, and most rare keys are missing.
    """
    sampled_key = when(rand(seed=0) < sample_fraction(), struct(*estimated)).alias(
        "_key"
    )
    counts_df = stage_table(
        facts.select(*counted, sampled_key).groupBy(*counted, "_key").count()
    )
    sampled_df = counts_df.filter("_key IS NOT NULL").select("_key.*", "count")
    return (
        counts_df.groupBy(*counted).agg(*aliased_columns(total_rows="sum(count)")),
        sampled_df.groupBy(*estimated).agg(
            *aliased_columns(total_rows=f"sum(count) / {sample_fraction()}")
        ),
    )


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join, limiting each salted key to about ``ROWS_PER_TASK`` fact rows.

    A hot key's fact rows are distributed across several salt buckets and its lookup rows are replicated to each.
    Key sizes are estimated, which only affects balance: every fact row still joins each matching lookup row exactly
    once. Estimation takes a pass over ``facts``, unless ``sizes`` already provides the keys and their ``total_rows``.
    """
    keys = list(keys)
    if sizes is None:
        sampled_df = facts.select(*keys).sample(sample_fraction(), seed=0)
        sizes = sampled_df.groupBy(*keys).agg(
            *aliased_columns(total_rows=f"count(*) / {sample_fraction()}")
        )
    bucket_counts_df = sizes.select(
        *keys, *aliased_columns(_width=f"int(ceil(total_rows / {ROWS_PER_TASK}))")
    ).filter("_width > 1")
    hot_keys_df = broadcast(
        checkpointed(bucket_counts_df.orderBy(desc("_width")).limit(MAX_HOT_KEYS))
    )
    num_buckets = coalesce("_width", lit(1))
    # Hash the row contents to distribute distinct rows, and the input partition ID to distribute exact duplicates.
    hashed_df = facts.withColumn(
        SALT_COLUMN, xxhash64(*facts.columns, spark_partition_id())
    )
    return (
        hashed_df.join(hot_keys_df, keys, "left")
        .withColumn(SALT_COLUMN, pmod(SALT_COLUMN, num_buckets).cast("int"))
        .drop("_width"),
        lookup.join(hot_keys_df, keys, "left")
        .withColumn(SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1)))
        .drop("_width"),
    )


def materialize_for_size_estimate(lookup: DataFrame) -> DataFrame:
    """Stage the lookup uncompressed so its size estimate is reliable. Skip staging if its input is very small."""
    return (
        lookup
        if fits_broadcast(lookup, COMPRESSION_MARGIN)
        else stage_table(lookup, **UNCOMPRESSED_OPTIONS)
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_measured: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key. ``how`` is inner, left, left_semi or left_anti.

    The lookup is broadcast if it is small enough after :func:`materialize_for_size_estimate`, which avoids shuffling
    the facts. Otherwise both sides are shuffled with the hot keys salted. A lookup whose plan fans out its input rows
    must be written to storage first. If the fact row counts per key are known, pass them as ``sizes`` to skip the
    sampling pass in :func:`salt_hot_keys`.
    """
    lookup = lookup if is_measured else materialize_for_size_estimate(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    facts, lookup = salt_hot_keys(facts, lookup, keys, sizes)
    return facts.join(lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)
