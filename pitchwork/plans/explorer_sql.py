"""The explorer queries as DuckDB SQL."""

from pitchwork.plans.shared_sql import (
    SECTIONS_CTE,
    VALID_PREDICTIONS_CTE,
    json_flag,
    json_integer,
    json_list,
    json_number,
    json_text,
)


def _select_json_fields(extractor, document: str, path: str, *names: str) -> str:
    return ", ".join(
        f"{extractor(document, f'{path}.{name}')} AS {name}" for name in names
    )


_DIRECTIONS = ("underprediction", "overprediction", "zero_error")
_DIRECTIONS_PRESENT = " AND ".join(
    f"{extractor('section', f'.metrics.{direction}_{metric}')} IS NOT NULL"
    for direction in _DIRECTIONS
    for metric, extractor in (("count", json_integer), ("rate", json_number))
)

OVERVIEW_SQL = f"""
WITH {SECTIONS_CTE}
SELECT run_id, population, {_select_json_fields(json_integer, "evaluation", "", "schema_version")},
    {_select_json_fields(json_integer, "evaluation", ".evaluation", "dataset_rows", "split_random_state")},
    {json_number("evaluation", ".evaluation.test_size")} AS test_fraction,
    {json_number("evaluation", ".evaluation.validation_size")} AS validation_fraction,
    {_select_json_fields(json_integer, "section", ".split_sizes", "train_size", "validation_size", "test_size")},
    {json_integer("section", ".checkpoint_metadata.input_feature_count")} AS feature_count,
    {_select_json_fields(json_integer, "section", ".metrics", "test_samples")},
    {_select_json_fields(json_number, "section", ".metrics", "mae", "rmse", "r2", "mean_error")},
    test_samples + mae + rmse + r2 + mean_error IS NOT NULL AND {_DIRECTIONS_PRESENT} AS metrics_complete
FROM sections WHERE json_type(section) = 'OBJECT'
"""

TRAINING_SUMMARY_SQL = f"""
WITH {SECTIONS_CTE}
SELECT run_id, population, len({json_list("history", ".train_loss")})::INT AS epochs_stored,
    {json_integer("history", ".best_epoch")}::INT AS best_epoch,
    {_select_json_fields(json_number, "history", "", "best_validation_mae")}, {_select_json_fields(json_flag, "history", "", "stopped_early")}
FROM sections WHERE epochs_stored + best_epoch + best_validation_mae IS NOT NULL
"""


def _numbers(document: str, path: str) -> str:
    return f"list_transform({json_list(document, path)}, lambda item: {json_number('item', '')})"


TRAINING_CURVES_SQL = f"""
WITH {SECTIONS_CTE},
histories AS (
    SELECT run_id, population, {_select_json_fields(_numbers, "history", "", "train_loss", "validation_loss", "validation_mae")},
        {_select_json_fields(json_integer, "history", "", "best_epoch")}, len(train_loss) AS n
    FROM sections),
points AS (
    SELECT *, unnest(range(1, n + 1))::INT AS epoch FROM histories
    WHERE len(validation_loss) = n AND len(validation_mae) = n AND best_epoch BETWEEN 1 AND n
        AND list_count(train_loss || validation_loss || validation_mae) = 3 * n)
SELECT run_id, population, epoch, points.train_loss[epoch] AS train_loss,
    points.validation_loss[epoch] AS validation_loss, points.validation_mae[epoch] AS validation_mae,
    epoch = best_epoch AS is_best, list_min(points.train_loss || points.validation_loss) > 0 AS log_scale
FROM points
"""


def _build_entries_cte(key: str) -> str:
    return f"""{SECTIONS_CTE},
    entries AS (
        SELECT run_id, population, generate_subscripts(items, 1)::INT AS entry_no, unnest(items) AS item
        FROM (SELECT *, {json_list("section", f".error_analysis.{key}")} AS items FROM sections))"""


STORED_BANDS_SQL = f"""
WITH {_build_entries_cte("rating_ranges")},
bands AS (
    SELECT run_id, population, entry_no, {_select_json_fields(json_text, "item", "", "rating_range")},
        {_select_json_fields(json_integer, "item", "", "samples")},
        {_select_json_fields(json_number, "item", "", "actual_mean", "mean_error", "mae", "rmse")}
    FROM entries)
SELECT *, samples < 30 AS small_sample,
    bool_and(coalesce(rating_range IS NOT NULL AND samples >= 1 AND mae >= 0, false)) OVER chart AS drawable,
    if(drawable, coalesce(1.35::DOUBLE * nullif(max(mae) OVER chart, 0), 1), NULL) AS axis_top
FROM bands WINDOW chart AS (PARTITION BY run_id, population)
"""

STORED_LARGEST_ERRORS_SQL = f"""
WITH {_build_entries_cte("largest_absolute_errors")}
SELECT run_id, population, entry_no, {_select_json_fields(json_integer, "item", "", "player_id")},
    {_select_json_fields(json_number, "item", "", "actual_overall", "predicted_overall", "error", "absolute_error")},
    player_id + actual_overall + predicted_overall + error + absolute_error IS NOT NULL
        AND coalesce({json_text("item", ".population")} IN ('goalkeeper', 'outfield'), false) AS entry_ok
FROM entries
"""

COMPARISON_PANELS_SQL = f"""
WITH {SECTIONS_CTE},
sides AS (
    SELECT run_id, population, {_select_json_fields(json_number, "side", "", "mae", "rmse", "r2")},
        {_select_json_fields(json_integer, "side", "", "test_samples")}
    FROM (SELECT *, json_extract(evaluation, '$.comparison.' || population) AS side FROM sections)),
figures AS (
    SELECT *, unnest(['mae', 'rmse', 'r2']) AS metric, unnest([mae, rmse, r2]) AS figure,
        unnest([mae, rmse, -r2]) AS loss
    FROM sides WHERE mae >= 0 AND rmse >= 0 AND r2 IS NOT NULL AND test_samples >= 1)
SELECT run_id, metric, keeper.figure AS goalkeeper_value, other.figure AS outfield_value,
    keeper.test_samples AS goalkeeper_samples, other.test_samples AS outfield_samples,
    CASE WHEN keeper.loss < other.loss THEN 'goalkeeper' WHEN keeper.loss > other.loss THEN 'outfield' ELSE 'tie' END
        AS better
FROM figures AS keeper JOIN figures AS other USING (run_id, metric)
WHERE keeper.population = 'goalkeeper' AND other.population = 'outfield'
"""

ERROR_HISTOGRAM_SQL = f"""
WITH {VALID_PREDICTIONS_CTE},
ranges AS (
    SELECT run_id, if(min(error) = max(error), 0.5, 0) AS margin, min(error) - margin AS lo, max(error) + margin AS hi
    FROM valid GROUP BY run_id),
counts AS (
    SELECT run_id, population, least(39, floor((40 * (error - lo)) / (hi - lo)))::INT AS bin, count(*) AS size
    FROM valid JOIN ranges USING (run_id) GROUP BY ALL),
slots AS (
    SELECT run_id, population, count(*) AS n, avg(error) AS mean_error, unnest(range(40))::INT AS bin
    FROM valid GROUP BY run_id, population)
SELECT run_id, population, bin, coalesce(size, 0) AS row_count, row_count / (n * ((hi - lo) / 40)) AS density,
    lo AS range_low, hi AS range_high, mean_error
FROM slots JOIN ranges USING (run_id) LEFT JOIN counts USING (run_id, population, bin)
"""

RATING_GRID_SQL = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT run_id, population, floor(actual_overall + 0.5) AS actual_rating,
    floor(predicted_overall + 0.5) AS predicted_rating, count(*) AS row_count
FROM valid GROUP BY ALL
"""

ERROR_BARS_SQL = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT run_id, row_number() OVER (PARTITION BY run_id
        ORDER BY absolute_error DESC, population, player_id, actual_overall, predicted_overall, error)::INT AS bar_no,
    concat_ws(' ', population, chr(183), 'id', player_id) AS label, actual_overall, predicted_overall, error
FROM valid QUALIFY bar_no <= 10
"""

FILTER_BOUNDS_SQL = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT run_id, coalesce(population, 'both') AS scope, floor(min(actual_overall)) AS rating_low,
    ceil(max(actual_overall)) AS rating_high, 0::DOUBLE AS error_low,
    ceil(max(absolute_error) * 100) / 100 AS error_high, count(*) AS row_count
FROM valid GROUP BY run_id, ROLLUP (population)
"""

_MATCHES_CTE = rf"""{VALID_PREDICTIONS_CTE},
requests AS (
    SELECT *, coalesce(regexp_replace(player_id_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS id_text,
        coalesce(population IN ('goalkeeper', 'outfield'), true)
        AND coalesce(direction IN ('all', 'under', 'over'), true)
        AND coalesce(isfinite(rating_low) AND isfinite(rating_high) AND rating_low <= rating_high,
            coalesce(rating_low, rating_high) IS NULL)
        AND coalesce(isfinite(error_low) AND isfinite(error_high) AND error_low <= error_high,
            coalesce(error_low, error_high) IS NULL)
        AND regexp_full_match(id_text, '([+-]?[0-9]+)?') AS sound
    FROM filter_requests),
candidates AS (
    SELECT request_id, valid.*, coalesce(actual_overall BETWEEN rating_low AND rating_high, true)
        AND coalesce(absolute_error BETWEEN error_low AND error_high, true)
        AND CASE direction WHEN 'under' THEN error < 0 WHEN 'over' THEN error > 0 ELSE true END
        AND (id_text = '' OR player_id IS NOT DISTINCT FROM try_cast(id_text AS BIGINT)) AS is_match
    FROM requests JOIN valid USING (run_id) WHERE sound AND coalesce(requests.population = valid.population, true))"""

MATCH_COUNTS_SQL = f"""
WITH {_MATCHES_CTE}
SELECT request_id, sound, if(sound, count(is_match), NULL) AS total_rows,
    if(sound, count(*) FILTER (is_match), NULL) AS matching_rows
FROM requests LEFT JOIN candidates USING (request_id) GROUP BY request_id, sound
"""

MATCHING_PREDICTIONS_SQL = f"""
WITH {_MATCHES_CTE}
SELECT request_id, row_number() OVER (PARTITION BY request_id
        ORDER BY absolute_error DESC, player_id, actual_overall, predicted_overall, error, population) AS row_no,
    player_id, actual_overall, predicted_overall, error, absolute_error, population
FROM candidates WHERE is_match
"""
