"""Evaluate explorer filter requests against the valid predictions of their run."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from pitchwork.domain import GROUP, POPULATIONS, PREDICTION_COLUMNS
from pitchwork.errors import SettingsError
from pitchwork.functions.numeric import INFINITY, is_finite
from pitchwork.functions.predictions import KNOWN_POPULATION
from pitchwork.functions.sql import (
    all_of,
    case_when,
    first_match,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from pitchwork.operators.error_analysis import largest_error_order
from pitchwork.operators.ranking import with_running_totals
from pitchwork.operators.skew import (
    SALT_COLUMN,
    UNCOMPRESSED_OPTIONS,
    lookup_join,
    salt_hot_keys,
    spread,
)
from pitchwork.sources.tables import create_local_table, stage_table

REQUEST_SCHEMA = """
    request_id bigint, run_id bigint, population string, rating_low double, rating_high double,
    error_low double, error_high double, direction string, player_id_text string
"""

# The error signs that match each direction.
DIRECTIONS = {"all": (-1, 0, 1), "under": (-1,), "over": (1,)}

# Scopes with at most this many requests are joined directly to their predictions, without an index.
MAX_DIRECT_REQUESTS = 64

# A request is scoped to a whole run or to one player in it. Using the scope as the join key keeps player requests cheap.
SCOPE_KEYS = ["run_id", "whole_run", "wanted_player"]

_ID_PATTERN = r"r'\A\p{IsWhite_Space}*+([+-]?+[0-9]++)?+\p{IsWhite_Space}*+\z'"

# Bin ratings by 1 point and absolute errors by 0.1: at most 101 * 51 cells per population and sign.
_GRID_CELL = struct_of(
    population="population",
    sign="int(signum(error))",
    rating="int(least(100, greatest(0, actual_overall)))",
    error="int(10 * least(5, greatest(0, absolute_error)))",
)
_OVERLAP_CONDITION = all_of(
    [
        "array_contains(populations, cell.population)",
        "array_contains(signs, cell.sign)",
        "least_rating <= rating_high AND greatest_rating >= rating_low",
        "least_error <= error_high AND greatest_error >= error_low",
    ]
)
_MATCH_CONDITION = all_of(
    [
        "array_contains(populations, population)",
        "array_contains(signs, int(signum(error)))",
        "actual_overall BETWEEN rating_low AND rating_high",
        "absolute_error BETWEEN error_low AND error_high",
    ]
)


def _is_invalid_range(low: str, high: str) -> str:
    return f"NOT (({low} IS NULL AND {high} IS NULL) OR ({is_finite(low)} AND {is_finite(high)} AND {low} <= {high}))"


# The reason a request fails validation; null if it is valid.
REQUEST_REJECTION_REASON = first_match(
    {
        "unknown_population": f"NOT {KNOWN_POPULATION}",
        "unknown_direction": f"NOT {is_in('direction', DIRECTIONS)}",
        "bad_rating_range": _is_invalid_range("rating_low", "rating_high"),
        "bad_error_range": _is_invalid_range("error_low", "error_high"),
        "bad_player_id": f"player_id_text NOT RLIKE {_ID_PATTERN}",
    }
)


def filter_predictions(
    valid_predictions: DataFrame,
    population: str | None = None,
    rating_range: tuple[float, float] | None = None,
    error_range: tuple[float, float] | None = None,
    direction: str = "all",
    player_id: int | str | None = None,
) -> DataFrame:
    """Return predictions matching one filter, largest absolute error first. Raise ``SettingsError`` if it is invalid.

    The filter is validated with the same rules as a stored request, and its predicates are pushed down to the scan.
    """
    bounds = [
        None if bound is None else float(bound)
        for pair in (rating_range, error_range)
        for bound in pair or (None, None)
    ]
    request_row = dict(
        zip(
            ("rating_low", "rating_high", "error_low", "error_high"),
            bounds,
            strict=True,
        )
    )
    string_fields = {
        "population": population,
        "direction": direction,
        "player_id_text": player_id,
    }
    request_row |= {
        name: None if value is None else str(value)
        for name, value in string_fields.items()
    }
    request = create_local_table(
        valid_predictions.sparkSession, [request_row], REQUEST_SCHEMA
    )
    if rejection_reason := request.selectExpr(REQUEST_REJECTION_REASON).first()[0]:
        raise SettingsError(f"the filter is not sound: {rejection_reason}")
    criteria = _normalize_filters(request).first()
    if criteria is None:
        return valid_predictions.limit(0)
    conditions = [
        is_in("population", criteria.populations),
        is_in("signum(error)", criteria.signs),
        f"actual_overall BETWEEN {literal(criteria.rating_low)} AND {literal(criteria.rating_high)}",
        f"absolute_error BETWEEN {literal(criteria.error_low)} AND {literal(criteria.error_high)}",
        f"{criteria.whole_run} OR {GROUP} = {criteria.wanted_player}",
    ]
    return valid_predictions.filter(all_of(conditions)).orderBy(
        *largest_error_order(GROUP), "population"
    )


def matching_predictions(
    requests: DataFrame, valid_predictions: DataFrame
) -> DataFrame:
    """Return the predictions matching each valid request, numbered in ``row_no`` by descending absolute error.

    For runs with many requests, each request is compared only with predictions in the grid cells it overlaps.
    """
    # Break ties by input partition ID so that heavily duplicated rows do not skew a single task.
    filters = _normalize_filters(requests)
    order = [*largest_error_order(GROUP), "population", "origin"]
    candidates = _scope_predictions(
        valid_predictions.selectExpr(
            "run_id", *PREDICTION_COLUMNS, "spark_partition_id() AS origin"
        ),
        filters,
    )
    matches = _answer(
        filters, candidates, _join_matches_by_cell, *PREDICTION_COLUMNS, "origin"
    )
    ranked = with_running_totals(
        matches, ["request_id"], order, "found", in_ranges=True
    )
    return ranked.selectExpr(
        "request_id", "found_before + 1 AS row_no", *PREDICTION_COLUMNS
    )


def match_counts(requests: DataFrame, valid_predictions: DataFrame) -> DataFrame:
    """Return each request's validity flag with its total and matching prediction counts.

    For runs with many requests, comparing every request with every prediction would be quadratic. These runs are
    counted with a range index per block of predictions instead.
    """
    filters = _normalize_filters(requests)
    candidates = _scope_predictions(
        valid_predictions.select(
            "run_id", GROUP, "population", "actual_overall", "error", "absolute_error"
        ),
        filters,
    )
    partial_counts = _answer(filters, candidates, _count_by_index)

    per_population = {
        population: f"count_if(population = '{population}')"
        for population in POPULATIONS
    }
    run_counts = valid_predictions.groupBy("run_id").agg(
        *aliased_columns(everyone="count(*)", **per_population)
    )
    flagged_requests = requests.select(
        "request_id",
        "run_id",
        "population",
        *aliased_columns(sound=f"{REQUEST_REJECTION_REASON} IS NULL"),
    )
    total = case_when(
        "population",
        {population: population for population in POPULATIONS},
        otherwise="everyone",
    )
    counts = {"total_rows": total, "matching_rows": "found"}
    counts_if_valid = aliased_columns(
        **{
            name: f"if(sound, coalesce({count}, 0), NULL)"
            for name, count in counts.items()
        }
    )
    return (
        lookup_join(flagged_requests, run_counts, ["run_id"], "left")
        .join(
            partial_counts.groupBy("request_id").agg(
                *aliased_columns(found="sum(found)")
            ),
            "request_id",
            "left",
        )
        .select("request_id", "sound", *counts_if_valid)
    )


def _normalize_filters(requests: DataFrame) -> DataFrame:
    """Return valid requests with defaults filled in. Those whose player ID overflows 64 bits cannot match and are dropped."""
    digits = f"coalesce(regexp_extract(player_id_text, {_ID_PATTERN}), '')"
    direction = case_when(
        "coalesce(direction, 'all')",
        {name: literal(signs) for name, signs in DIRECTIONS.items()},
    )
    normalized_columns = aliased_columns(
        whole_run=f"{digits} = ''",
        wanted_player=f"if({digits} = '', 0L, try_cast({digits} AS bigint))",
        populations=f"nvl2(population, array(population), {literal(POPULATIONS)})",
        signs=direction,
        rating_low=f"coalesce(rating_low, -{INFINITY})",
        rating_high=f"coalesce(rating_high, {INFINITY})",
        error_low=f"coalesce(error_low, -{INFINITY})",
        error_high=f"coalesce(error_high, {INFINITY})",
    )
    valid_requests = requests.filter(f"{REQUEST_REJECTION_REASON} IS NULL")
    return valid_requests.select("request_id", "run_id", *normalized_columns).filter(
        "wanted_player IS NOT NULL"
    )


def _scope_predictions(valid_predictions: DataFrame, filters: DataFrame) -> DataFrame:
    """Emit each prediction once per requested scope it belongs to (run, player or both).

    The requested run and player keys are much smaller than the requests, so they can be broadcast at far larger scale.
    """
    runs = filters.groupBy("run_id").agg(
        *aliased_columns(run_asked="bool_or(whole_run)")
    )
    players = filters.filter("NOT whole_run").selectExpr(
        "run_id", f"wanted_player AS {GROUP}", "true AS player_asked"
    )
    flagged_predictions = lookup_join(
        lookup_join(valid_predictions, runs, ["run_id"]),
        players.distinct(),
        ["run_id", GROUP],
        "left",
    )
    scopes = "if(player_asked, if(run_asked, array(true, false), array(false)), if(run_asked, array(true), NULL))"
    candidates = flagged_predictions.selectExpr(
        *valid_predictions.columns, f"explode({scopes}) AS whole_run"
    )
    return candidates.selectExpr(
        "*", f"if(whole_run, 0L, bigint({GROUP})) AS wanted_player"
    )


def _answer(
    filters: DataFrame,
    offered: DataFrame,
    if_busy: Callable[..., DataFrame],
    *columns: str,
) -> DataFrame:
    """Return ``request_id``, the match count ``found`` and ``columns``, using ``if_busy`` for scopes with many requests."""
    columns = ("request_id", "found", *columns)
    hot_scopes = (
        filters.groupBy(*SCOPE_KEYS)
        .count()
        .filter(f"count > {MAX_DIRECT_REQUESTS}")
        .select(*SCOPE_KEYS)
    )
    if hot_scopes.isEmpty():
        return _join_matches(filters, offered, SCOPE_KEYS).select(*columns)
    direct_matches = _join_matches(
        lookup_join(filters, hot_scopes, SCOPE_KEYS, "left_anti"), offered, SCOPE_KEYS
    )
    indexed_matches = if_busy(
        *(
            lookup_join(df, hot_scopes, SCOPE_KEYS, "left_semi")
            for df in (filters, offered)
        )
    )
    return direct_matches.select(*columns).union(indexed_matches.select(*columns))


def _join_matches(filters: DataFrame, offered: DataFrame, keys: list[str]) -> DataFrame:
    return (
        lookup_join(offered, filters, keys)
        .filter(_MATCH_CONDITION)
        .selectExpr("*", "1L AS found")
    )


def _join_matches_by_cell(filters: DataFrame, offered: DataFrame) -> DataFrame:
    binned_predictions = spread(offered).select("*", *aliased_columns(cell=_GRID_CELL))
    cell_bounds = aliased_columns(
        least_rating="min(actual_overall)",
        greatest_rating="max(actual_overall)",
        least_error="min(absolute_error)",
        greatest_error="max(absolute_error)",
    )
    cells = binned_predictions.groupBy(*SCOPE_KEYS, "cell").agg(*cell_bounds)
    filter_cells = (
        lookup_join(spread(filters), cells, SCOPE_KEYS)
        .filter(_OVERLAP_CONDITION)
        .select(*filters.columns, "cell")
    )
    # Stage the result: the join fans out, so its size cannot be estimated from its inputs.
    return _join_matches(
        stage_table(filter_cells, **UNCOMPRESSED_OPTIONS),
        binned_predictions,
        [*SCOPE_KEYS, "cell"],
    )


def _count_by_index(filters: DataFrame, offered: DataFrame) -> DataFrame:
    """Count matches with a range index, salting both requests and predictions to bound the rows of each per task."""
    keys = [*SCOPE_KEYS, "population", "sign"]
    points = offered.selectExpr(
        *SCOPE_KEYS,
        "population",
        "int(signum(error)) AS sign",
        "actual_overall",
        "absolute_error",
    )
    boxes = filters.withColumn("population", explode("populations")).withColumn(
        "sign", explode("signs")
    )
    salted_dfs = salt_hot_keys(boxes.drop("populations", "signs"), points, keys)
    boxes, points = (
        df.withColumnRenamed(SALT_COLUMN, "request_block") for df in salted_dfs
    )
    keys.append("request_block")
    points, boxes = salt_hot_keys(points, boxes, keys)
    blocks = points.groupBy(*keys, SALT_COLUMN).cogroup(
        boxes.groupBy(*keys, SALT_COLUMN)
    )
    return blocks.applyInArrow(_count_in_boxes, "request_id bigint, found bigint")


def _count_in_boxes(points: pa.Table, boxes: pa.Table) -> pa.Table:
    """Count the points in each (rating, error) bounding box in O((points + boxes) log^2 points).

    With points sorted by rating, a range is the difference of two prefixes, and each prefix splits into at most one
    aligned block per power-of-two size. For each size, errors are sorted within blocks and counted by binary search.
    """
    points = points.sort_by("actual_overall")
    ratings = points["actual_overall"].to_numpy()
    errors, error_ranks = np.unique(
        points["absolute_error"].to_numpy(), return_inverse=True
    )

    def find_index_bounds(values: np.ndarray, dimension: str) -> np.ndarray:
        low = boxes[f"{dimension}_low"].to_numpy()
        high = boxes[f"{dimension}_high"].to_numpy()
        return np.array(
            [values.searchsorted(low, "left"), values.searchsorted(high, "right")]
        )

    prefix_ends, (low, high) = find_index_bounds(ratings, "rating"), find_index_bounds(
        errors, "error"
    )
    prefix_counts = np.zeros_like(prefix_ends)
    for level in range(len(ratings).bit_length()):
        index = np.sort((np.arange(len(ratings)) >> level) * len(errors) + error_ranks)
        offset = ((prefix_ends >> level) - 1) * len(errors)
        prefix_counts += (prefix_ends >> level & 1) * (
            index.searchsorted(offset + high) - index.searchsorted(offset + low)
        )
    return pa.table(
        {
            "request_id": boxes["request_id"],
            "found": prefix_counts[1] - prefix_counts[0],
        }
    )
