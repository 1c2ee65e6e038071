"""Small summary tables for the explorer's charts and sliders, computed from valid predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchwork.domain import GROUP, POPULATIONS
from pitchwork.errors import SettingsError, require_integer
from pitchwork.functions.sql import all_of, aliased_columns
from pitchwork.operators.error_analysis import RUN_POPULATION_KEYS, largest_error_order
from pitchwork.operators.ranking import top_k
from pitchwork.operators.skew import UNCOMPRESSED_OPTIONS, lookup_join
from pitchwork.sources.tables import stage_table

BOTH = "both"
POINT_COLUMNS = ("run_id", "population", GROUP, "actual_overall", "predicted_overall")

_AXIS_BOUNDS = {
    "axis_low": "min(least(actual_overall, predicted_overall))",
    "axis_high": "max(greatest(actual_overall, predicted_overall))",
}
_RANGE_PADDING = "if(min(error) = max(error), 0.5D, 0D)"
_ERROR_RANGE = {
    "range_low": f"min(error) - {_RANGE_PADDING}",
    "range_high": f"max(error) + {_RANGE_PADDING}",
}


def filter_by_population(valid_df: DataFrame, population: str) -> DataFrame:
    """Filter predictions to one population, or keep 'both'. Charts then bin, rank and sample the filtered rows."""
    if population not in (*POPULATIONS, BOTH):
        raise SettingsError(
            f"population must be one of {(*POPULATIONS, BOTH)}, got {population!r}"
        )
    return (
        valid_df
        if population == BOTH
        else valid_df.filter(col("population") == population)
    )


def error_histogram(
    valid_df: DataFrame, chart: str = "run_id", bins: int = 40
) -> DataFrame:
    """Compute equal-width error histograms, including empty bins. Populations in a chart share the same bin edges."""
    histograms = _build_histograms(valid_df, [chart], bins).selectExpr(
        "*", "posexplode(bin_counts) AS (bin, row_count)"
    )
    density = f"try_divide(row_count, total_rows * ((range_high - range_low) / {bins})) AS density"
    output_columns = (
        "bin",
        "row_count",
        density,
        "range_low",
        "range_high",
        "mean_error",
    )
    return histograms.selectExpr(chart, "population", *output_columns)


def _build_histograms(
    valid_df: DataFrame,
    chart: Sequence[str],
    bins: int,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Bin errors per chart and population. ``totals`` may provide each chart's ``total_rows`` and error range."""
    require_integer("bins", bins)
    series_keys = list(dict.fromkeys([*chart, "population"]))
    errors = valid_df.select(*series_keys, "error")
    group_keys = [*series_keys, *_ERROR_RANGE]
    ranges = (
        errors.groupBy(*chart).agg(*aliased_columns(**_ERROR_RANGE))
        if totals is None
        else totals.select(*chart, *_ERROR_RANGE)
    )
    bin_expr = f"int(least({bins - 1}, floor(try_divide({bins} * (error - range_low), range_high - range_low))))"
    return (
        lookup_join(errors, ranges, chart, sizes=totals)
        .groupBy(*group_keys, *aliased_columns(bin=bin_expr))
        .agg(*aliased_columns(size="count(*)", signed="sum(error)"))
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                sizes="map_from_entries(collect_list(struct(bin, size)))",
                total="sum(size)",
                signed="sum(signed)",
            )
        )
        .selectExpr(
            *group_keys,
            "total AS total_rows",
            "signed / total AS mean_error",
            f"transform(sequence(0, {bins - 1}), bin -> coalesce(sizes[bin], 0)) AS bin_counts",
        )
    )


def sample_per_group(
    valid_df: DataFrame,
    keys: Sequence[str],
    size: int,
    seed: int = 42,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Uniformly sample ``size`` points per group without replacement, and add the group's ``total_rows``.

    Each group's rows are logically ordered by hash bucket and then by value, independent of input order, and ``size``
    row indices are sampled. Bucket counts identify the buckets containing those indices, so all other rows are
    filtered out before the shuffle. Using sqrt(rows * size) buckets keeps both steps to about that many rows.

    Only groups with more than ``size`` rows are sampled; the others are returned in full. Rows with a null key are
    dropped. ``totals`` optionally provides precomputed ``total_rows`` per group.
    """
    require_integer("size", size)
    require_integer("seed", seed, minimum=0)
    keys_sql = ", ".join(keys)
    bucket_keys = [*keys, "bucket"]
    if totals is None:
        totals = valid_df.groupBy(*keys).agg(*aliased_columns(total_rows="count(*)"))
    large_groups = stage_table(
        totals.filter(f"total_rows > {size}").select(*keys, "total_rows"),
        **UNCOMPRESSED_OPTIONS,
    )
    points = valid_df.select(*POINT_COLUMNS).filter(
        all_of(f"{key} IS NOT NULL" for key in keys)
    )
    small_group_rows = lookup_join(
        points, large_groups, keys, "left_anti", is_measured=True, sizes=large_groups
    )
    bucket_expr = f"pmod(xxhash64({seed}, {', '.join(POINT_COLUMNS)}), ceil(sqrt(total_rows * {size})))"
    large_group_rows = lookup_join(
        points, large_groups, keys, is_measured=True, sizes=large_groups
    ).select("*", *aliased_columns(bucket=bucket_expr))

    start_offset_expr = (
        f"sum(count) OVER (PARTITION BY {keys_sql} ORDER BY bucket) - count AS place"
    )
    bucket_offsets = (
        large_group_rows.groupBy(*bucket_keys)
        .count()
        .selectExpr(*bucket_keys, "count", start_offset_expr)
    )
    sampled_indices = large_groups.selectExpr(
        *keys, f"explode({_sample_indices(keys_sql, size, seed)}) AS place"
    )
    containing_bucket_expr = f"max(nvl2(bucket, struct(place, bucket, count), NULL)) OVER (PARTITION BY {keys_sql} ORDER BY place) AS home"
    bucketed_indices = (
        bucket_offsets.unionByName(sampled_indices, allowMissingColumns=True)
        .selectExpr("*", containing_bucket_expr)
        .filter("bucket IS NULL")
    )
    bucket_aggs = aliased_columns(
        places="collect_list(place - home.place)", total_rows="max(home.count)"
    )
    sampled_buckets = stage_table(
        bucketed_indices.groupBy(*keys, "home.bucket").agg(*bucket_aggs),
        **UNCOMPRESSED_OPTIONS,
    )

    end_offset_expr = f"sum(count) OVER (PARTITION BY {keys_sql}, bucket ORDER BY {', '.join(POINT_COLUMNS)}) AS end"
    candidates = lookup_join(
        large_group_rows,
        sampled_buckets.select(*bucket_keys),
        bucket_keys,
        "left_semi",
        sizes=sampled_buckets,
    )
    candidates = (
        candidates.groupBy(*large_group_rows.columns)
        .count()
        .selectExpr("*", end_offset_expr)
    )
    matching_indices_expr = (
        "explode(filter(places, place -> place BETWEEN end - count AND end - 1))"
    )
    sampled = (
        candidates.join(sampled_buckets.select(*bucket_keys, "places"), bucket_keys)
        .selectExpr("*", matching_indices_expr)
        .select(*POINT_COLUMNS, "total_rows")
    )
    total_rows_expr = (
        f"coalesce(total_rows, count(*) OVER (PARTITION BY {keys_sql})) AS total_rows"
    )
    return small_group_rows.unionByName(sampled, allowMissingColumns=True).selectExpr(
        *small_group_rows.columns, total_rows_expr
    )


def _sample_indices(keys_sql: str, size: int, seed: int) -> str:
    """Build SQL for ``size`` distinct random indices below ``total_rows``: permute small ranges, oversample large ones."""
    hash_expr = f"xxhash64({seed}, {keys_sql}, turn)"
    permuted = f"sort_array(transform(sequence(0L, total_rows - 1), turn -> struct({hash_expr} AS lot, turn AS turn))).turn"
    oversampled = f"array_distinct(transform(sequence(1L, {2 * size + 100}L), turn -> pmod({hash_expr}, total_rows)))"
    return f"slice(if(total_rows <= {4 * size}, {permuted}, {oversampled}), 1, {size})"


def scatter_sample(valid_df: DataFrame, size: int = 500, seed: int = 42) -> DataFrame:
    """Return a deterministic sample of each run for the actual-versus-predicted chart, with shared axis bounds."""
    axis_exprs = {
        name: f"{bound} OVER (PARTITION BY run_id)"
        for name, bound in _AXIS_BOUNDS.items()
    }
    sampled = sample_per_group(valid_df, ["run_id"], size, seed)
    return sampled.select(
        *POINT_COLUMNS,
        "total_rows",
        *aliased_columns(shown_rows=f"least(total_rows, {size})", **axis_exprs),
    )


def population_charts(
    valid_df: DataFrame, size: int = 5000, bars: int = 10, bins: int = 40
) -> DataFrame:
    """Return one row per run and population, with a histogram, largest errors and scatter points for that group only."""
    require_integer("size", size)
    top_errors = top_k(
        valid_df,
        RUN_POPULATION_KEYS,
        largest_error_order("population", GROUP),
        bars,
        "bar_no",
    ).groupBy(*RUN_POPULATION_KEYS)
    top_errors = top_errors.agg(
        *aliased_columns(
            bars=f"sort_array(collect_list(struct(bar_no, {GROUP}, error)))"
        )
    )
    totals = stage_table(
        valid_df.groupBy(*RUN_POPULATION_KEYS).agg(
            *aliased_columns(total_rows="count(*)", **_ERROR_RANGE)
        ),
        **UNCOMPRESSED_OPTIONS,
    )
    scatter = sample_per_group(
        valid_df, RUN_POPULATION_KEYS, size, totals=totals
    ).groupBy(*RUN_POPULATION_KEYS)
    scatter = scatter.agg(
        *aliased_columns(
            points="sort_array(collect_list(struct(actual_overall, predicted_overall)))",
            **_AXIS_BOUNDS,
        )
    )
    charts = (
        _build_histograms(valid_df, RUN_POPULATION_KEYS, bins, totals)
        .join(top_errors, list(RUN_POPULATION_KEYS))
        .join(scatter, list(RUN_POPULATION_KEYS))
    )
    series_columns = aliased_columns(
        bar_player_ids=f"bars.{GROUP}",
        bar_errors="bars.error",
        shown_rows="bigint(size(points))",
        scatter_actual="points.actual_overall",
        scatter_predicted="points.predicted_overall",
    )
    return charts.select(
        *RUN_POPULATION_KEYS,
        "total_rows",
        "range_low",
        "range_high",
        "mean_error",
        "bin_counts",
        *series_columns,
        *_AXIS_BOUNDS,
    )


def rating_grid(valid_df: DataFrame, chart: str = "run_id") -> DataFrame:
    """Count predictions per pair of rounded actual and predicted ratings. Unlike sampling, this keeps all outliers."""
    rounded_ratings = {
        f"{prefix}_rating": _whole("floor", f"({prefix}_overall + 0.5D)")
        for prefix in ("actual", "predicted")
    }
    return valid_df.groupBy(
        chart, "population", *aliased_columns(**rounded_ratings)
    ).agg(*aliased_columns(row_count="count(*)"))


def largest_error_bars(valid_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each run's largest errors across both populations, as labelled signed bars."""
    bars = top_k(
        valid_df, ["run_id"], largest_error_order("population", GROUP), limit, "bar_no"
    )
    label = f"population || ' · id ' || {GROUP} AS label"
    return bars.selectExpr(
        "run_id", "bar_no", label, "actual_overall", "predicted_overall", "error"
    )


def filter_bounds(valid_df: DataFrame) -> DataFrame:
    """Compute slider bounds covering all of a run's predictions, for each population and for both combined."""
    bounds = valid_df.groupBy("run_id", "population").agg(
        *aliased_columns(
            low="min(actual_overall)",
            high="max(actual_overall)",
            worst="max(absolute_error)",
            size="count(*)",
        )
    )
    scoped_bounds = bounds.selectExpr(
        "*", "explode(array(population, 'both')) AS scope"
    )
    return scoped_bounds.groupBy("run_id", "scope").agg(
        *aliased_columns(
            rating_low=_whole("floor", "min(low)"),
            rating_high=_whole("ceil", "max(high)"),
            error_low="0D",
            error_high=f"{_whole('ceil', 'max(worst) * 100')} / 100",
            row_count="sum(size)",
        )
    )


def _whole(rounding_function: str, value: str) -> str:
    """Build SQL for ``floor`` or ``ceil`` as a double. Spark's built-ins return bigint, which very large doubles overflow."""
    return f"if(abs({value}) < {float(2**53)}D, double({rounding_function}({value})), {value})"
