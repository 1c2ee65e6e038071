"""DuckDB SQL for the scoring and evaluation queries."""

from pitchwork.plans.shared_sql import (
    LABELLED_CTE,
    FEATURE_SPEC_CTE,
    SPLIT_CTE,
    r2,
    build_scored_cte,
)

_SCORED_ALL_CTE = f"{LABELLED_CTE}, " + build_scored_cte("labelled WHERE scorable")
_SCORED_VAL_CTE = f"{SPLIT_CTE}, " + build_scored_cte("records WHERE split = 'val'")
_SCORED_TEST_CTE = f"{SPLIT_CTE}, " + build_scored_cte("records WHERE split = 'test'")
_REGRESSION_METRIC_EXPRS = f"avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, {r2('error', 'overall')} AS r2"

FINAL_METRICS_SQL = f"""
WITH {_SCORED_TEST_CTE},
sizes AS (
    SELECT population, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'val') AS val_rows
    FROM records GROUP BY ALL)
SELECT population, train_rows, val_rows, count(*) AS test_rows, {_REGRESSION_METRIC_EXPRS}, avg(error) AS mean_error,
    count(*) FILTER (error < 0) AS under_count, count(*) FILTER (error > 0) AS over_count,
    count(*) FILTER (error = 0) AS zero_count
FROM scored JOIN sizes USING (population) WHERE stage = 'final' GROUP BY population, train_rows, val_rows
"""

BASELINE_ASSOCIATIONS_SQL = f"""
WITH {_SCORED_TEST_CTE}, {FEATURE_SPEC_CTE},
errors AS (
    SELECT population, raw, round(error, 9) AS e, avg(abs(e)) OVER (PARTITION BY population) AS population_mae
    FROM scored WHERE stage = 'baseline'),
cells AS (
    SELECT population, population_mae, feature, raw[feature_index] AS x, e
    FROM errors JOIN specification USING (population) WHERE feature <> 'preferred_foot' AND x IS NOT NULL),
ranks AS (
    SELECT *, rank() OVER (own ORDER BY x) - rank() OVER (own ORDER BY x DESC) AS by_value,
        rank() OVER (own ORDER BY e) - rank() OVER (own ORDER BY e DESC) AS by_error,
        rank() OVER (own ORDER BY abs(e)) - rank() OVER (own ORDER BY abs(e) DESC) AS by_size
    FROM cells WINDOW own AS (PARTITION BY population, feature))
SELECT population, feature, count(*) AS pairs,
    if(max(by_error) > 0, corr(by_value, by_error), NULL) AS signed_error_spearman,
    if(max(by_size) > 0, corr(by_value, by_size), NULL) AS absolute_error_spearman, population_mae
FROM ranks GROUP BY population, feature, population_mae HAVING min(x) < max(x)
"""

TEST_PREDICTIONS_SQL = f"""
WITH {_SCORED_TEST_CTE}
SELECT player_id, overall::DOUBLE AS actual_overall, predicted_overall, error, abs(error) AS absolute_error, population
FROM scored WHERE stage = 'final'
"""

STAGE_COMPARISON_SQL = f"""
WITH {_SCORED_VAL_CTE}
SELECT population, stage, count(*) AS samples, avg(error * error) AS val_loss, {_REGRESSION_METRIC_EXPRS},
    row_number() OVER (PARTITION BY population ORDER BY mae, stage) = 1 AS preferred
FROM scored GROUP BY population, stage
"""

SCALED_RECORDS_SQL = f"""
WITH {_SCORED_ALL_CTE}
SELECT population, player_id, game_version, game_update, z::FLOAT[] AS features,
    (len(raw) - list_count(raw))::INT AS filled_count
FROM inputs WHERE stage = 'final'
"""

PLAYER_SCORES_SQL = f"""
WITH {_SCORED_ALL_CTE}
SELECT population, player_id, game_version, game_update, overall, predicted_overall FROM scored WHERE stage = 'final'
"""
