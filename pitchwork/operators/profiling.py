"""What a wide table holds: gaps, repeats, distributions and how its columns follow the target."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from pitchwork.domain import FEATURES, GROUP, NUMERIC_FEATURES, TARGET
from pitchwork.errors import require_columns, require_integer
from pitchwork.functions.numeric import ceil_div, finite_or_null, is_finite, nan_to_null
from pitchwork.functions.players import TARGET_IN_RANGE
from pitchwork.functions.sql import (
    array_of,
    case_when,
    first_match,
    literal,
    aliased_columns,
    is_in,
    quoted,
    struct_of,
)
from pitchwork.operators.populations import with_population
from pitchwork.operators.statistics import (
    SAMPLE_STD,
    summarise_features,
    summarise_values,
)

COLUMNS_PER_SCAN = 20


def numeric_columns(df: DataFrame, with_booleans: bool = False) -> list[str]:
    kinds = (NumericType, BooleanType) if with_booleans else NumericType
    return [field.name for field in df.schema if isinstance(field.dataType, kinds)]


def candidate_columns(df: DataFrame) -> list[str]:
    """The columns that could be model inputs: the numeric ones except the target and ids."""
    return [
        name
        for name in numeric_columns(df)
        if name != TARGET and not name.endswith("_id")
    ]


def present(field: StructField) -> str:
    """The column with NaN turned into null."""
    name = quoted(field.name)
    return (
        nan_to_null(name)
        if isinstance(field.dataType, (FloatType, DoubleType))
        else name
    )


def aggregate_per_column(
    df: DataFrame,
    figures: Callable[[StructField], dict[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per column, within each group ``by``: its ``column_name`` and the aggregates that ``figures`` gives.

    Columns are aggregated in groups, each with a scan of its own columns. A columnar table is still read only
    once, and every group is narrow enough for whole-stage code generation, which gives up on very wide rows.
    """
    fields = [field for field in df.schema if field.name not in by]
    groups = []
    for start in range(0, len(fields), COLUMNS_PER_SCAN):
        group = fields[start : start + COLUMNS_PER_SCAN]
        rows = array_of(
            struct_of(column_name=literal(field.name), **figures(field))
            for field in group
        )
        groups.append(df.groupBy(*by).agg(*aliased_columns(columns=rows)))
    return reduce(lambda left, right: left.union(right), groups).selectExpr(
        *by, "inline_outer(columns)"
    )


def missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per column the number of nulls and NaNs, beside the ``row_count``."""
    counts = aggregate_per_column(
        df,
        lambda field: {"present": f"count({present(field)})", "row_count": "count(*)"},
        by,
    )
    return counts.selectExpr(
        *by, "column_name", "row_count - present AS missing_count", "row_count"
    )


def column_missingness(df: DataFrame) -> DataFrame:
    """Kind, missing count, percent and tier of every column."""
    is_numeric = f"array_contains(cast({literal(numeric_columns(df))} AS array<string>), column_name)"
    tiers = {
        "none": "missing_count = 0",
        "under_10": "missing_count * 10 < row_count",
        "10_to_50": "missing_count * 2 <= row_count",
    }
    return missing_counts(df).select(
        "column_name",
        *aliased_columns(
            kind=first_match({"numeric": is_numeric}, otherwise="categorical"),
            missing_count="missing_count",
            missing_pct="coalesce(try_divide(100D * missing_count, row_count), 0D)",
            tier=first_match(tiers, otherwise="over_50"),
        ),
    )


def gaps_by_segment(players: DataFrame) -> DataFrame:
    """The columns with gaps in each population and edition, and whether the population's model uses them.

    A gap is ``structural`` if the column has no value at all there. Filling it gives every such record one value.
    """
    gaps = missing_counts(
        with_population(players), by=["population", "game_version"]
    ).filter("missing_count > 0")
    return gaps.select(
        "*",
        *aliased_columns(
            structural="missing_count = row_count",
            is_feature=_is_feature("column_name"),
        ),
    )


def _is_feature(name: str) -> str:
    return case_when(
        "population",
        {population: is_in(name, names) for population, names in FEATURES.items()},
    )


def count_row_occurrences(
    df: DataFrame, identity: Sequence[str] | None = None
) -> DataFrame:
    """One row per set of equal rows, with its size as ``copies``.

    ``identity`` names columns known to determine the whole row, so that only they are shuffled. Without it all
    columns are compared.
    """
    return df.groupBy(*map(quoted, identity or df.columns)).agg(
        *aliased_columns(copies="count(*)")
    )


def find_duplicate_groups(
    df: DataFrame, identity: Sequence[str] | None = None
) -> DataFrame:
    """The sets of two or more equal rows, and how many rows each adds to the duplicate count."""
    return (
        count_row_occurrences(df, identity)
        .filter("copies > 1")
        .selectExpr("*", "copies - 1 AS extra_rows")
    )


def integrity_summary(
    df: DataFrame, identity: Sequence[str] | None = None
) -> DataFrame:
    """One row: size, column kinds, duplicate rows and distinct players (null without a player column)."""
    numeric = len(numeric_columns(df))
    return count_row_occurrences(df, identity).agg(
        *aliased_columns(
            total_rows="coalesce(sum(copies), 0)",
            total_columns=literal(len(df.columns)),
            numeric_columns=literal(numeric),
            categorical_columns=literal(len(df.columns) - numeric),
            duplicate_rows="coalesce(sum(copies - 1), 0)",
            unique_players=(
                f"count(DISTINCT {GROUP})" if GROUP in df.columns else "bigint(NULL)"
            ),
        )
    )


def target_statistics(df: DataFrame, target: str = TARGET) -> DataFrame:
    """One row: the target's missing count, range, mean, exact median and sample standard deviation."""
    values = df.select(
        *aliased_columns(name=literal(target), value=nan_to_null(quoted(target)))
    )
    return summarise_values(values, ["name"]).agg(
        *aliased_columns(
            target_missing="coalesce(max(missing_count), 0)",
            target_min="max(min_value)",
            target_max="max(max_value)",
            target_mean="max(mean_value)",
            target_median="max(median_value)",
            target_std=f"max({SAMPLE_STD})",
        )
    )


def target_distribution(
    df: DataFrame, target: str = TARGET, bins: int = 10
) -> DataFrame:
    """Counts in equal-width bins that include their upper edge, empty bins too.

    The first bin reaches a thousandth of the range below the minimum. A constant target is given a narrow range
    of its own and falls in the middle bin.
    """
    require_integer("bins", bins)
    whole = isinstance(df.schema[target].dataType, IntegralType)
    values = df.select(
        col(quoted(target)).cast("bigint" if whole else "double").alias("value")
    )
    values = values.filter(is_finite("value"))
    low, high = values.selectExpr("min(value)", "max(value)").first()
    every_bin = df.sparkSession.range(
        1, 1 if low is None else bins + 1, numPartitions=1
    )

    if low == high:
        margin = 0.001 * (abs(low or 0) or 1)
        low, span, bin_of_value = (
            (low or 0) - margin,
            2 * margin,
            literal((bins + 1) // 2),
        )
        lowest_edge = low
    else:
        span = high - low
        lowest_edge = low - 0.001 * span
        scaled = f"{bins} * (value - {literal(low)})"
        position = (
            ceil_div(scaled, span) if whole else f"ceil({scaled} / {literal(span)})"
        )
        bin_of_value = f"least({bins}, greatest(1, {position}))"

    def edge(number: str) -> str:
        return f"{literal(float(low))} + ({number}) * {literal(float(span))} / {bins}"

    placed = values.selectExpr(f"int({bin_of_value}) AS bin", "1 AS weight")
    counts = (
        placed.union(every_bin.selectExpr("int(id)", "0"))
        .groupBy("bin")
        .agg(*aliased_columns(row_count="sum(weight)"))
    )
    edges = aliased_columns(
        lower_edge=f"if(bin = 1, {literal(lowest_edge)}, {edge('bin - 1')})",
        upper_edge=edge("bin"),
    )
    return counts.select("bin", *edges, "row_count")


def records_per_player(players: DataFrame) -> DataFrame:
    """How many players have how many records, with their share of all players and of all rows."""
    per_edition = players.groupBy(GROUP, "game_version").agg(
        *aliased_columns(records="count(*)")
    )
    per_player = per_edition.groupBy(GROUP).agg(
        *aliased_columns(records="sum(records)", editions="count(game_version)")
    )
    sizes = per_player.groupBy("records").agg(
        *aliased_columns(players="count(*)", mean_editions="avg(editions)")
    )
    # Different record counts add up to at most the table's n rows, so there are fewer than sqrt(2n) of them.
    totals = aliased_columns(
        all_players="sum(players)",
        all_rows="sum(records * players)",
        sizes="collect_list(struct(*))",
    )
    shares = aliased_columns(
        player_share="players / all_players", row_share="records * players / all_rows"
    )
    return (
        sizes.agg(*totals)
        .selectExpr("*", "inline(sizes)")
        .select("records", "players", *shares, "mean_editions")
    )


def feature_statistics(players: DataFrame) -> DataFrame:
    """Missing, infinite and finite counts and exact statistics of each population's numeric inputs and target."""
    columns = {
        population: (*names, TARGET) for population, names in NUMERIC_FEATURES.items()
    }
    require_columns(players, (name for names in columns.values() for name in names))
    return summarise_features(with_population(players), columns).selectExpr(
        "population",
        "feature AS column_name",
        "missing_count",
        "infinite_count",
        "finite_count",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        f"{SAMPLE_STD} AS std_value",
    )


def target_correlations(players: DataFrame) -> DataFrame:
    """Pearson correlation of each numeric column, ids aside, with the target, and whether the model uses it."""
    candidates = candidate_columns(players)
    values = array_of(f"double({quoted(name)})" for name in candidates)
    cells = with_population(players).selectExpr(
        "population", TARGET, f"posexplode({values}) AS (position, value)"
    )
    paired = f"{TARGET_IN_RANGE} AND {is_finite('value')}"
    pairs = cells.select(
        "population",
        "position",
        *aliased_columns(
            x=f"if({paired}, value, NULL)", y=f"if({paired}, double({TARGET}), NULL)"
        ),
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    moments = pairs.groupBy("population", "position").agg(
        *aliased_columns(
            pairs="count(x)",
            correlation=f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL)",
        )
    )
    name = f"{literal(candidates)}[position]"
    used = f"{_is_feature(name)} AS is_feature"
    return moments.selectExpr(
        "population", f"{name} AS column_name", "pairs", "correlation", used
    )


def approximate_profile(
    df: DataFrame, distinct_bits: int = 14, quantile_size: int = 2000
) -> DataFrame:
    """Per column: the exact present count, and a sketched distinct count and median.

    The table is read once and only fixed-size sketches are shuffled. With the defaults the distinct count has a
    standard error of 0.8% (HyperLogLog), and the median is almost surely within 0.2% of the middle rank (KLL).
    """

    def figures(field: StructField) -> dict[str, str]:
        name, median = quoted(field.name), "double(NULL)"
        if isinstance(field.dataType, NumericType):
            sketch = f"kll_sketch_agg_double({finite_or_null(name)}, {quantile_size})"
            median = f"if(count({finite_or_null(name)}) > 0, kll_sketch_get_quantile_double({sketch}, 0.5), NULL)"
        hashed = f"if({present(field)} IS NULL, NULL, xxhash64({name}))"
        return {
            "present_count": f"count({present(field)})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hashed}, {distinct_bits}))",
            "approx_median": median,
        }

    return aggregate_per_column(df, figures)
