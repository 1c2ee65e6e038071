"""The splitting and preprocessing queries as DuckDB SQL."""

from pitchwork.plans.shared_sql import (
    FEATURE_VALUE_EXPR,
    LABELLED_CTE,
    RAW_FEATURES_EXPR,
    SCALED_FEATURES_EXPR,
    FEATURE_SPEC_CTE,
    SPLIT_CTE,
)

POPULATION_FEATURES_SQL = f"""
WITH {LABELLED_CTE}
SELECT population, player_id, game_version, game_update, overall, preferred_foot, raw[:3] || raw[5:] AS numeric_features
FROM (SELECT *, {RAW_FEATURES_EXPR} AS raw FROM labelled) WHERE overall IS NOT NULL
"""

GROUP_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT population, player_id, split, count(*) AS row_count FROM records GROUP BY ALL"

SPLIT_STATISTICS_SQL = f"""
WITH {SPLIT_CTE},
fates AS (
    SELECT population, player_id, overall, CASE WHEN overall IS NULL THEN 'missing_target'
        WHEN scorable AND overall BETWEEN 0 AND 100 THEN split ELSE 'rejected' END AS outcome
    FROM labelled LEFT JOIN placed USING (population, player_id)),
outcomes AS (
    SELECT population, count(*) AS total, unnest(['train', 'val', 'test', 'missing_target', 'rejected']) AS outcome
    FROM labelled GROUP BY population)
SELECT population, outcome, count(player_id) AS row_count, count(DISTINCT player_id) AS players,
    count(player_id) / total AS row_share, avg(overall) AS target_mean
FROM outcomes LEFT JOIN fates USING (population, outcome) GROUP BY population, outcome, total
"""

SPLIT_LEAKS_SQL = f"""
WITH {SPLIT_CTE},
schemes AS (
    SELECT 'grouped' AS scheme, population, player_id, split FROM records
    UNION ALL SELECT 'by_edition', population, player_id,
        ['test', 'val', 'train'][least(3, dense_rank() OVER (PARTITION BY population ORDER BY game_version DESC))]
    FROM usable),
members AS (
    SELECT scheme, population, split_pair, player_id, count(*) FILTER (starts_with(split_pair, split)) AS in_first,
        count(*) FILTER (ends_with(split_pair, split)) AS in_second
    FROM (SELECT *, unnest(['train_val', 'train_test', 'val_test']) AS split_pair FROM schemes) GROUP BY ALL)
SELECT scheme, population, split_pair, count(*) FILTER (in_first > 0) AS first_players,
    count(*) FILTER (in_second > 0) AS second_players, count(*) FILTER (in_first * in_second > 0) AS shared_players,
    sum(sign(in_first) * in_second)::BIGINT AS leaked_rows
FROM members GROUP BY ALL
"""

_STATE_CTE = f"""{SPLIT_CTE}, {FEATURE_SPEC_CTE},
cells AS (
    SELECT population, feature, feature_index, {FEATURE_VALUE_EXPR} AS cell
    FROM records JOIN specification USING (population) WHERE split = 'train'),
typical AS (
    SELECT population, feature, if(feature = 'preferred_foot', (avg(cell) > 0.5)::DOUBLE, median(cell)) AS fill
    FROM cells GROUP BY population, feature),
state AS (
    SELECT population, feature, feature_index, fill, avg(coalesce(cell, fill)) AS mean,
        if(min(cell) = max(cell), 1, stddev_pop(coalesce(cell, fill))) AS scale, 1 AS schema_version
    FROM cells JOIN typical USING (population, feature) GROUP BY population, feature, feature_index, fill)"""

PREPROCESSING_STATE_SQL = f"WITH {_STATE_CTE} SELECT * FROM state"

PREPROCESSED_SPLITS_SQL = f"""
WITH {_STATE_CTE},
vectors AS (
    SELECT population, list(fill ORDER BY feature_index) AS fills, list(mean ORDER BY feature_index) AS means,
        list(scale ORDER BY feature_index) AS scales
    FROM state GROUP BY population)
SELECT population, split, player_id, game_version, game_update, {SCALED_FEATURES_EXPR}::FLOAT[] AS features,
    overall::FLOAT AS target
FROM (SELECT *, {RAW_FEATURES_EXPR} AS raw FROM records) JOIN vectors USING (population)
"""
