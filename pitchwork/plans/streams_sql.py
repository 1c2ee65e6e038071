"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from pitchwork.plans.shared_sql import (
    RATING_BANDS_CTE,
    ERROR_METRIC_EXPRS,
    LABELLED_CTE,
    VALID_PREDICTIONS_CTE,
    r2,
    build_scored_cte,
    build_early_stopping_cte,
)

ARRIVAL_SCORES_SQL = f"""
WITH {LABELLED_CTE}, {build_scored_cte("labelled WHERE scorable")}
SELECT population, player_id, game_version, game_update, predicted_overall, error FROM scored WHERE stage = 'final'
"""

EDITION_QUALITY_SQL = """
SELECT game_version, count(*) AS row_count, count(*) - count(DISTINCT players) AS duplicate_rows,
    count(*) - count(overall) AS missing_targets,
    count(*) FILTER (overall NOT BETWEEN 0 AND 100) AS out_of_range_targets,
    count(*) FILTER (preferred_foot NOT IN ('Right', 'Left')) AS unexpected_feet,
    count(*) FILTER (isinf(mentality_composure)) AS infinite_rows, out_of_range_targets = 0 AS passes_gate
FROM players GROUP BY game_version
"""

RUN_METRICS_SQL = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT run_id, population, count(*) AS samples, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
    {r2("residual", "actual_overall")} AS r2, avg(residual) AS mean_error,
    count(*) FILTER (residual < 0) AS under_count, count(*) FILTER (residual > 0) AS over_count
FROM valid GROUP BY run_id, population
"""

DAILY_ERRORS_SQL = f"""
WITH {RATING_BANDS_CTE}
SELECT scored_at::DATE AS scored_on, population, rating_range, count(*) AS samples, {ERROR_METRIC_EXPRS}
FROM banded GROUP BY ALL
"""

TRIAL_STATUS_SQL = f"""
WITH {build_early_stopping_cte()}
SELECT trial_id,
    CASE WHEN bool_or(stops) THEN 'stop' WHEN max(epoch) = epochs THEN 'finished' ELSE 'running' END AS status,
    max(epoch) AS last_epoch, max(epoch) FILTER (improved) AS best_epoch, min(finite_mae) AS best_val_mae
FROM walked GROUP BY trial_id, epochs
"""
