"""The trial-log queries as DuckDB SQL."""

from pitchwork.plans.shared_sql import build_early_stopping_cte

EPOCH_TRAIN_LOSS_SQL = """
SELECT trial_id, epoch, count(*) AS batches, sum(sample_count)::BIGINT AS samples,
    count(*) FILTER (NOT coalesce(isfinite(loss), false)) AS bad_batches,
    if(bad_batches = 0, sum(loss * sample_count) / samples, NULL) AS train_loss
FROM (SELECT DISTINCT * FROM batch_logs) WHERE sample_count > 0 GROUP BY trial_id, epoch
"""

_BEST_EPOCH_CTE = """best AS (
    SELECT * FROM walked WHERE improved QUALIFY epoch = max(epoch) OVER (PARTITION BY trial_id, patience))"""

EARLY_STOPPING_SQL = f"""
WITH {build_early_stopping_cte()}, {_BEST_EPOCH_CTE},
ends AS (SELECT trial_id, count(*) AS n, bool_or(stops) AS stopped FROM walked GROUP BY trial_id)
SELECT trial_id, coalesce(n, 0)::INT AS epochs_completed, coalesce(stopped, false) AS stopped_early,
    epoch AS best_epoch, val_mae, val_rmse, val_r2
FROM trials LEFT JOIN ends USING (trial_id) LEFT JOIN best USING (trial_id)
"""

SEARCH_WINNERS_SQL = f"""
WITH {build_early_stopping_cte()}, {_BEST_EPOCH_CTE}
SELECT search_id, trial_id, search_kind, population, learning_rate, batch_size, epoch AS best_epoch,
    val_mae AS best_val_mae, count(*) OVER (PARTITION BY search_id) AS competing_trials,
    lead(val_mae) OVER standing AS runner_up_mae
FROM best WINDOW standing AS (PARTITION BY search_id ORDER BY val_mae, trial_index, trial_id)
QUALIFY row_number() OVER standing = 1
"""

FINE_RATE_GRID_SQL = f"""
WITH coarse AS (SELECT * FROM trials WHERE search_kind = 'learning_rate'), {build_early_stopping_cte("coarse")}, {_BEST_EPOCH_CTE},
winners AS (
    SELECT search_id, first(learning_rate ORDER BY val_mae, trial_index, trial_id) AS w FROM best GROUP BY search_id),
grid AS (
    SELECT search_id, w, exp((ln(greatest(1e-4, w / 3)) * (4 - step) + ln(least(1e-2, w * 3)) * step) / 4) AS rate
    FROM (SELECT *, unnest(range(5)) AS step FROM winners WHERE w BETWEEN 1e-4 AND 1e-2))
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY rate)::INT AS fine_index, w AS coarse_winner,
    rate AS learning_rate
FROM grid WHERE NOT EXISTS (
    FROM coarse WHERE coarse.search_id = grid.search_id
        AND abs(coarse.learning_rate - rate) <= 1e-9 * greatest(coarse.learning_rate, rate))
"""


def _epoch_budget_exprs(budget: int) -> str:
    return f"""count(epoch) FILTER (epoch <= {budget})::INT AS epochs_{budget},
        max(epoch) FILTER (improved AND epoch <= {budget}) AS best_epoch_{budget},
        min(finite_mae) FILTER (epoch <= {budget}) AS best_mae_{budget}"""


EPOCH_BUDGETS_SQL = f"""
WITH {build_early_stopping_cte()}
SELECT trial_id, trials.population, {_epoch_budget_exprs(30)}, {_epoch_budget_exprs(50)}, best_mae_30 - best_mae_50 AS mae_gain,
    coalesce(best_epoch_50 > 30, false) AS longer_helped
FROM trials LEFT JOIN walked USING (trial_id) WHERE trials.epochs >= 50 GROUP BY trial_id, trials.population
"""

PATIENCE_SWEEP_SQL = f"""
WITH swept AS (SELECT * EXCLUDE (patience), unnest([1, 2, 3, 5, 7, 10]) AS patience FROM trials), {build_early_stopping_cte("swept")},
outcomes AS (
    SELECT population, patience, count(*) AS n, bool_or(stops) AS stopped, min(finite_mae) AS best,
        min(lowest_logged) AS attainable
    FROM walked GROUP BY trial_id, population, patience HAVING bool_or(improved))
SELECT population, patience, count(*) AS trials, count(*) FILTER (stopped) AS stopped_trials,
    sum(n)::BIGINT AS total_epochs, avg(best) AS mean_best_mae,
    count(*) FILTER (attainable < best) AS missed_best_trials
FROM outcomes GROUP BY ALL
"""

RUN_RECORDS_SQL = f"""
WITH {build_early_stopping_cte()}, losses AS ({EPOCH_TRAIN_LOSS_SQL})
SELECT trial_id, experiment_name, list(epoch ORDER BY epoch) AS epoch_numbers,
    list(losses.train_loss ORDER BY epoch) AS train_loss,
    list(if(isfinite(walked.val_loss), walked.val_loss, NULL) ORDER BY epoch) AS val_loss,
    list(finite_mae ORDER BY epoch) AS val_mae, max(epoch) FILTER (improved) AS best_epoch,
    min(finite_mae) AS best_val_mae, bool_or(stops) AS stopped_early
FROM walked LEFT JOIN losses USING (trial_id, epoch) GROUP BY trial_id, experiment_name HAVING bool_or(improved)
"""
