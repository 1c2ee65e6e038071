"""Spearman rank correlation of each raw feature with the signed and the absolute error.

The input is *observations*: predictions joined with the ``features`` array of their record. Each feature, and the
errors it is compared with, is ranked over the rows where that feature is finite. Ties get their average rank. Ranks
are centred on zero, so a correlation reduces to a ratio of sums of products.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from pitchwork.domain import RECORD_KEY
from pitchwork.functions.numeric import finite_or_null
from pitchwork.functions.sql import (
    array_of,
    case_when,
    literal,
    aliased_columns,
    is_in,
    without_codegen,
)
from pitchwork.operators.rank_kernels import (
    ERROR_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_INDICES,
    compute_rank_products,
    stretch_cells,
)
from pitchwork.operators.ranking import with_running_totals
from pitchwork.operators.skew import (
    UNCOMPRESSED_OPTIONS,
    lookup_join,
    materialize_for_size_estimate,
)
from pitchwork.session import checkpointed
from pitchwork.sources.tables import stage_table

_FINITE_FEATURES = [finite_or_null(name) for name in FEATURE_COLUMNS]
RAW_FEATURES = f"{array_of([without_codegen(_FINITE_FEATURES[0]), *_FINITE_FEATURES[1:]])} AS features"

# Groups of up to this many rows (about 80 MB of features) are ranked in memory by a single task.
MAX_TASK_GROUP = 250_000

# The approximation treats errors in the same log-scale bucket as ties. These constants set the bucket resolution and
# the range in powers of two, which caps the number of buckets at 4,611 regardless of the data.
BUCKETS_PER_DOUBLING = 64
SMALLEST_POWER, LARGEST_POWER = -24, 12

_STACK_ERROR_KINDS = (
    "stack(2, "
    + ", ".join(f"'{kind}', {column}" for kind, column in ERROR_COLUMNS.items())
    + ") AS (kind, level)"
)

# The centred average rank of a block of ``size`` consecutive rows, derived from its running total.
_CENTRED_RANK = "(size_before + (size - size_total) / 2)"


def make_feature_joiner(
    players: DataFrame, sizes: DataFrame | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins predictions with their record's features, dropping unmatched predictions.

    Pass ``sizes``, the predictions' ``total_rows`` per record key, to avoid scanning for hot keys on each call.
    """
    records = materialize_for_size_estimate(
        players.select(*RECORD_KEY, *FEATURE_COLUMNS).distinct()
    )

    def with_features(predictions: DataFrame) -> DataFrame:
        # Build the array after the join, since the integer columns are half the size of an array of doubles.
        joined = lookup_join(
            predictions, records, RECORD_KEY, is_measured=True, sizes=sizes
        )
        return joined.selectExpr(*predictions.columns, RAW_FEATURES)

    return with_features


def join_features(predictions: DataFrame, players: DataFrame) -> DataFrame:
    return make_feature_joiner(players)(predictions)


def rank_correlations(
    rows: DataFrame,
    keys: Sequence[str],
    with_features: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute exact correlations per group and non-constant feature. ``keys`` must include ``population``.

    Most groups are small and need one shuffle. Groups too large for a single task use a distributed sort. ``rows``
    holds either observations or narrow predictions, which ``with_features`` enriches only after the split into small
    and large groups. ``sizes`` optionally provides precomputed ``total_rows`` per group.
    """
    keys = list(keys)

    def to_observations(df: DataFrame) -> DataFrame:
        return with_features(df).select(*keys, *ERROR_COLUMNS.values(), "features")

    if sizes is None:
        sizes = rows.groupBy(*keys).agg(*aliased_columns(total_rows="count(*)"))
    large_groups = stage_table(
        sizes.where(f"total_rows > {MAX_TASK_GROUP}"), **UNCOMPRESSED_OPTIONS
    )
    if large_groups.isEmpty():
        return _correlations_from_products(
            _local_rank_products(to_observations(rows), keys), keys
        )
    join_large = partial(
        lookup_join, rows, large_groups, keys, is_measured=True, sizes=large_groups
    )
    local_products = _local_rank_products(
        to_observations(join_large("left_anti")), keys
    )
    distributed_products = _distributed_rank_products(
        stage_table(to_observations(join_large("left_semi"))), keys
    )
    return _correlations_from_products(
        local_products.unionByName(distributed_products), keys
    )


def approximate_rank_correlations(
    observations: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Estimate correlations per population and feature within ``tolerance``, using two scans and no row sort.

    Errors are counted in narrow logarithmic buckets and assigned their bucket's average rank; features keep their
    exact ranks. The counts also bound the approximation error, and any population whose bound exceeds the tolerance
    falls back to the exact computation.
    """
    keys = ["population"]
    bucket_ranks, fallback_populations = _rank_buckets(
        _count_buckets(observations).toArrow(), tolerance
    )
    needs_exact = col("population").isin(fallback_populations)
    ranks = observations.sparkSession.createDataFrame(bucket_ranks)

    ranked = observations.where(~needs_exact)
    agg_exprs = {}
    for kind, column in ERROR_COLUMNS.items():
        rank_lookup = ranks.where(f"kind = '{kind}'").selectExpr(
            "population", "bucket", f"ranks AS {kind}_ranks"
        )
        ranked = ranked.withColumn("bucket", expr(_error_bucket(column))).join(
            broadcast(rank_lookup), ["population", "bucket"]
        )
        rank = f"{kind}_ranks[position]"
        agg_exprs |= {
            f"{kind}_sum": f"sum({rank})",
            f"{kind}_squares": f"sum({rank} * {rank})",
        }
    is_population_feature = case_when(
        "population",
        {
            population: is_in("position", indices)
            for population, indices in FEATURE_INDICES.items()
        },
    )
    exploded = ranked.selectExpr("*", "posexplode_outer(features) AS (position, value)")
    per_value = exploded.where(
        f"value IS NOT NULL AND {is_population_feature}"
    ).groupBy("population", "position", "value")
    estimates = _correlations_from_products(
        _rank_products_from_values(
            per_value.agg(*aliased_columns(size="count(*)", **agg_exprs)), keys
        ),
        keys,
    )
    return (
        estimates.unionByName(rank_correlations(observations.where(needs_exact), keys))
        if fallback_populations
        else estimates
    )


def _correlations_from_products(products: DataFrame, keys: list[str]) -> DataFrame:
    def build_spearman_expr(kind: str) -> str:
        ratio = f"try_divide({kind}_product, sqrt(feature_squares * {kind}_squares))"
        return f"CASE WHEN abs({ratio}) <= 1e-12 THEN 0D WHEN abs({ratio}) > 1 THEN signum({ratio}) ELSE {ratio} END"

    correlation_exprs = {
        f"{kind}_error_spearman": build_spearman_expr(kind) for kind in ERROR_COLUMNS
    }
    non_constant = products.where("feature_squares > 0")
    return non_constant.select(
        *keys,
        *aliased_columns(
            feature=f"{literal(FEATURE_COLUMNS)}[position]",
            pairs="pairs",
            **correlation_exprs,
        ),
    )


def _local_rank_products(rows: DataFrame, keys: list[str]) -> DataFrame:
    sum_fields = [
        f"{kind}_{name} double"
        for kind in ERROR_COLUMNS
        for name in ("product", "squares")
    ]
    schema = _schema(
        rows,
        keys,
        "position int",
        "pairs bigint",
        "feature_squares double",
        *sum_fields,
    )
    return rows.groupBy(*keys).applyInArrow(
        lambda group: compute_rank_products(keys, group), schema
    )


def _distributed_rank_products(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sort by each error, rank within small blocks of sorted rows, and add block offsets to get global ranks."""
    group_keys = [*keys, "kind"]
    # Break ties by input partition ID so that a very common error value does not skew one range partition.
    unpivoted = rows.selectExpr("*", "spark_partition_id() AS origin").selectExpr(
        *keys, "features", "origin", _STACK_ERROR_KINDS
    )
    schema = _schema(
        unpivoted,
        group_keys,
        "level double, position int, value double, size bigint, sum double, squares double",
    )
    sorted_df = unpivoted.repartitionByRange(
        *group_keys, "level", "origin"
    ).sortWithinPartitions(*group_keys, "level")
    partial_sums = checkpointed(
        sorted_df.mapInArrow(partial(stretch_cells, group_keys), schema)
    )

    block_keys = [*group_keys, "position", "level"]
    sizes = with_running_totals(
        partial_sums.groupBy(*block_keys).agg(*aliased_columns(size="sum(size)")),
        block_keys[:-1],
        ["level"],
        "size",
    )
    block_offsets = sizes.select(*block_keys, *aliased_columns(centre=_CENTRED_RANK))
    agg_exprs = {"size": "sum(if(kind = 'signed', size, 0))"}
    for kind in ERROR_COLUMNS:
        agg_exprs[f"{kind}_sum"] = f"sum(if(kind = '{kind}', sum + size * centre, 0))"
        agg_exprs[f"{kind}_squares"] = (
            f"sum(if(kind = '{kind}', squares + centre * (2 * sum + size * centre), 0))"
        )
    per_value = (
        lookup_join(partial_sums, block_offsets, block_keys)
        .groupBy(*keys, "position", "value")
        .agg(*aliased_columns(**agg_exprs))
    )
    return _rank_products_from_values(per_value, keys)


def _rank_products_from_values(per_value: DataFrame, keys: list[str]) -> DataFrame:
    """Compute rank products from error ranks pre-aggregated by feature value, since equal values share a rank."""
    agg_exprs = {
        "pairs": "sum(size)",
        "feature_squares": f"sum(size * {_CENTRED_RANK} * {_CENTRED_RANK})",
    }
    for kind in ERROR_COLUMNS:
        agg_exprs |= {
            f"{kind}_product": f"sum({_CENTRED_RANK} * {kind}_sum)",
            f"{kind}_squares": f"sum({kind}_squares)",
        }
    feature_keys = [*keys, "position"]
    return (
        with_running_totals(per_value, feature_keys, ["value"], "size")
        .groupBy(*feature_keys)
        .agg(*aliased_columns(**agg_exprs))
    )


def _error_bucket(error: str) -> str:
    exponent = f"least({LARGEST_POWER}, greatest({SMALLEST_POWER}, log2(abs({error}))))"
    return f"int(signum({error}) * (1 + floor(({exponent} - ({SMALLEST_POWER})) * {BUCKETS_PER_DOUBLING})))"


def _count_buckets(observations: DataFrame) -> DataFrame:
    """Count each feature's non-null values by population, error kind and bucket, and flag fully ``tied`` buckets."""
    sizes = array_of(
        f"count(get(features, {position}))" for position in range(len(FEATURE_COLUMNS))
    )
    unpivoted = observations.selectExpr("population", "features", _STACK_ERROR_KINDS)
    buckets = unpivoted.groupBy(
        "population", "kind", *aliased_columns(bucket=_error_bucket("level"))
    )
    return buckets.agg(*aliased_columns(tied="min(level) = max(level)", sizes=sizes))


def _rank_buckets(buckets: pa.Table, tolerance: float) -> tuple[pa.Table, list[str]]:
    """Return each bucket's centred average ``ranks`` per feature, and the populations that need the exact fallback.

    Bucket ranks are a projection of the true ranks. A correlation is a cosine, so its error is bounded by the tangent
    of the angle between the two: sqrt(within-bucket rank variance / between-bucket rank variance).
    """
    sorted_buckets = buckets.sort_by("bucket")
    ranks = np.zeros((len(sorted_buckets), len(FEATURE_COLUMNS)))
    fallback_populations = set()
    for (population, _), group in sorted_buckets.to_pandas().groupby(
        ["population", "kind"]
    ):
        sizes = np.stack(group["sizes"]).astype(float)
        ranks[group.index] = sizes.cumsum(axis=0) - (sizes + sizes.sum(axis=0)) / 2
        ss_within = ((sizes**3 - sizes) / 12)[~group["tied"]].sum(axis=0)
        ss_between = (sizes * ranks[group.index] ** 2).sum(axis=0)
        if (ss_within > tolerance**2 * ss_between)[FEATURE_INDICES[population]].any():
            fallback_populations.add(population)
    ranks_array = pa.array(list(ranks), pa.list_(pa.float64()))
    return sorted_buckets.select(["population", "kind", "bucket"]).append_column(
        "ranks", ranks_array
    ), sorted(fallback_populations)


def _schema(df: DataFrame, keys: list[str], *fields: str) -> str:
    types = dict(df.dtypes)
    return ", ".join([*(f"{key} {types[key]}" for key in keys), *fields])
