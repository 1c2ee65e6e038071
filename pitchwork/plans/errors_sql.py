"""DuckDB SQL for the error-analysis queries."""

from pitchwork.plans.shared_sql import (
    RATING_BANDS_CTE,
    ERROR_METRIC_EXPRS,
    FEATURE_VALUE_EXPR,
    FEATURE_SPEC_CTE,
    VALID_PREDICTIONS_CTE,
    r2,
)

_PREDICTION_VALUE_COLUMNS = "actual_overall, predicted_overall, error, absolute_error"

_PREDICTIONS_WITH_PLAYERS_CTE = f"""{VALID_PREDICTIONS_CTE},
observed AS (
    SELECT * FROM valid JOIN (SELECT DISTINCT * FROM players) USING (player_id, game_version, game_update))"""

REGRESSION_METRICS_SQL = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT run_id, population, count(*) AS samples, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
    {r2("residual", "actual_overall")} AS r2
FROM valid GROUP BY run_id, population
"""

ERROR_DIRECTION_SQL = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT run_id, population, count(*) AS samples, avg(residual) AS mean_error,
    count(*) FILTER (residual < 0) AS under_count, count(*) FILTER (residual > 0) AS over_count,
    count(*) FILTER (residual = 0) AS zero_count, under_count / samples AS under_rate,
    over_count / samples AS over_rate, zero_count / samples AS zero_rate
FROM valid GROUP BY run_id, population
"""

BAND_ERRORS_SQL = f"""
WITH {RATING_BANDS_CTE}
SELECT run_id, population, rating_range, band_order, count(*) AS samples, avg(actual_overall) AS actual_mean,
    {ERROR_METRIC_EXPRS}, samples < 30 AS small_sample
FROM banded GROUP BY run_id, population, rating_range, band_order
"""

LARGEST_ERRORS_SQL = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT run_id, population, row_number() OVER (PARTITION BY run_id, population
    ORDER BY absolute_error DESC, player_id, {_PREDICTION_VALUE_COLUMNS})::INT AS error_rank, player_id, {_PREDICTION_VALUE_COLUMNS}
FROM valid QUALIFY error_rank <= 10
"""

ANONYMOUS_LARGEST_ERRORS_SQL = f"""
WITH {_PREDICTIONS_WITH_PLAYERS_CTE}
SELECT run_id, population, row_number() OVER (PARTITION BY run_id, population
        ORDER BY absolute_error DESC, player_id, game_version, game_update, {_PREDICTION_VALUE_COLUMNS})::INT AS error_rank,
    {_PREDICTION_VALUE_COLUMNS}, age, height_cm, weight_kg
FROM observed QUALIFY error_rank <= 10
"""


def _build_rank_correlations_sql(group_keys: str) -> str:
    """Build the query for feature-error Spearman correlations, grouped by ``group_keys``.

    Ties use average ranks: the ascending rank minus the descending rank is twice the centred average rank.
    """
    return f"""
    WITH {_PREDICTIONS_WITH_PLAYERS_CTE}, {FEATURE_SPEC_CTE},
    cells AS (
        SELECT {group_keys}, feature, {FEATURE_VALUE_EXPR} AS x, error, absolute_error
        FROM observed JOIN specification USING (population) WHERE feature <> 'preferred_foot' AND isfinite(x)),
    ranks AS (
        SELECT *, rank() OVER (own ORDER BY x) - rank() OVER (own ORDER BY x DESC) AS by_value,
            rank() OVER (own ORDER BY error) - rank() OVER (own ORDER BY error DESC) AS by_error,
            rank() OVER (own ORDER BY absolute_error) - rank() OVER (own ORDER BY absolute_error DESC) AS by_size
        FROM cells WINDOW own AS (PARTITION BY {group_keys}, feature))
    SELECT {group_keys}, feature, count(*) AS pairs,
        if(max(by_error) > 0, corr(by_value, by_error), NULL) AS signed_error_spearman,
        if(max(by_size) > 0, corr(by_value, by_size), NULL) AS absolute_error_spearman
    FROM ranks GROUP BY {group_keys}, feature HAVING min(x) < max(x)
    """


RANK_CORRELATIONS_SQL = _build_rank_correlations_sql("run_id, population")

# Exact reference values for validating the approximate pooled correlations.
POOLED_RANK_CORRELATIONS_SQL = _build_rank_correlations_sql("population")

POSITION_ERRORS_SQL = f"""
WITH {_PREDICTIONS_WITH_PLAYERS_CTE}
SELECT population, game_version,
    coalesce(nullif(trim(split_part(player_positions, ',', 1), ' '), ''), 'unknown') AS main_position,
    count(*) AS samples, count(DISTINCT player_id) AS players, {ERROR_METRIC_EXPRS}, samples < 30 AS small_sample
FROM observed GROUP BY population, game_version, main_position
"""

PLAYER_ERRORS_SQL = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT population, player_id, count(*) AS samples, count(DISTINCT run_id) AS runs, avg(error) AS mean_error,
    avg(absolute_error) AS mae, max(absolute_error) AS max_absolute_error,
    first(run_id ORDER BY absolute_error DESC, run_id) AS worst_run_id,
    CASE WHEN bool_and(error < 0) THEN 'under' WHEN bool_and(error > 0) THEN 'over' ELSE 'mixed' END AS leaning
FROM valid GROUP BY population, player_id
"""

RERUN_COMPARISON_SQL = f"""
WITH {VALID_PREDICTIONS_CTE},
reruns AS (SELECT run_id, reference_run_id FROM eval_runs WHERE reference_run_id IS NOT NULL),
pairs AS (
    SELECT reruns.run_id, max(predicted_overall) FILTER (valid.run_id = reruns.run_id) AS own,
        max(predicted_overall) FILTER (valid.run_id = reference_run_id) AS theirs
    FROM reruns JOIN valid ON valid.run_id IN (reruns.run_id, reference_run_id)
    GROUP BY reruns.run_id, population, player_id, game_version, game_update)
SELECT run_id, reference_run_id, count(own - theirs) AS shared_records, count(own) - shared_records AS new_records,
    count(theirs) - shared_records AS lost_records,
    count(own) FILTER (abs(own - theirs) > 1e-9 * greatest(1, abs(own), abs(theirs))) AS changed_records,
    max(abs(own - theirs)) AS max_shift,
    shared_records > 0 AND new_records + lost_records + changed_records = 0 AS reproduced
FROM reruns LEFT JOIN pairs USING (run_id) GROUP BY run_id, reference_run_id
"""

PUBLISHED_PREDICTIONS_SQL = f"WITH {VALID_PREDICTIONS_CTE} SELECT run_id, player_id, {_PREDICTION_VALUE_COLUMNS}, population FROM valid"
