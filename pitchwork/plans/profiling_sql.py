"""The audit queries as DuckDB SQL."""

from pyspark.sql.types import NumericType

from pitchwork.plans.shared_sql import (
    FEATURE_VALUE_EXPR,
    LABELLED_CTE,
    FEATURE_SPEC_CTE,
)
from pitchwork.sources.schemas import PLAYERS

_CANDIDATE_COLUMNS = [
    field.name
    for field in PLAYERS
    if isinstance(field.dataType, NumericType)
    and field.name != "overall"
    and not field.name.endswith("_id")
]

_COLUMN_KINDS_CTE = """kinds AS (
    SELECT column_name, if(column_type IN ('INTEGER', 'BIGINT', 'DOUBLE'), 'numeric', 'categorical') AS kind
    FROM (DESCRIBE players))"""

_MISSING_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER ({name} IS NULL OR (typeof({name}) = 'DOUBLE' AND isnan(try_cast({name} AS DOUBLE)))) AS {name}"
    for name in PLAYERS.names
)
_MISSING_COUNTS_CTE = f"gaps AS (UNPIVOT (SELECT {_MISSING_COUNT_EXPRS} FROM players) ON COLUMNS(*) INTO NAME column_name VALUE missing_count)"

_DUPLICATE_COUNT_EXPR = "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM players)) AS duplicate_rows"

DATASET_PROFILE_SQL = f"""
WITH {_COLUMN_KINDS_CTE}
SELECT count(*) AS total_rows, (SELECT count(*)::INT FROM kinds) AS total_columns,
    (SELECT count(*)::INT FROM kinds WHERE kind = 'numeric') AS numeric_columns,
    (SELECT count(*)::INT FROM kinds WHERE kind <> 'numeric') AS categorical_columns, {_DUPLICATE_COUNT_EXPR},
    count(DISTINCT player_id) AS unique_players, count(*) - count(overall) AS target_missing,
    min(overall)::DOUBLE AS target_min, max(overall)::DOUBLE AS target_max, avg(overall) AS target_mean,
    median(overall::DOUBLE) AS target_median, stddev_samp(overall) AS target_std
FROM players
"""

VALIDATION_SUMMARY_SQL = f"""
WITH {_MISSING_COUNTS_CTE}
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM gaps) AS column_count, true AS target_exists, {_DUPLICATE_COUNT_EXPR},
    (SELECT coalesce(list(column_name ORDER BY column_name), []) FROM gaps WHERE missing_count > 0) AS missing_columns,
    (SELECT coalesce(list(missing_count ORDER BY column_name), []) FROM gaps WHERE missing_count > 0) AS missing_counts,
    if(count(overall) < count(*), ['missing_values'], [])
        || if(bool_or(overall NOT BETWEEN 0 AND 100), ['out_of_range'], []) AS target_issues,
    count(*) FILTER (overall NOT BETWEEN 0 AND 100) AS out_of_range_rows, out_of_range_rows = 0 AS passes_gate
FROM players
"""

COLUMN_MISSINGNESS_SQL = f"""
WITH {_COLUMN_KINDS_CTE}, {_MISSING_COUNTS_CTE},
shares AS (
    SELECT *, coalesce(100 * missing_count / (SELECT nullif(count(*), 0) FROM players), 0) AS missing_pct
    FROM kinds JOIN gaps USING (column_name))
SELECT *, CASE WHEN missing_count = 0 THEN 'none' WHEN missing_pct < 10 THEN 'under_10'
    WHEN missing_pct <= 50 THEN '10_to_50' ELSE 'over_50' END AS tier
FROM shares
"""

SEGMENT_MISSINGNESS_SQL = f"""
WITH {LABELLED_CTE}, {FEATURE_SPEC_CTE},
counts AS (
    SELECT population, game_version AS edition, count(*) AS row_count, {_MISSING_COUNT_EXPRS} FROM labelled GROUP BY 1, 2),
gaps AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (population, edition, row_count)) INTO NAME column_name VALUE missing_count)
SELECT population, edition AS game_version, column_name, missing_count, row_count,
    missing_count = row_count AS structural,
    (population, column_name) IN (SELECT (population, feature) FROM specification) AS is_feature
FROM gaps WHERE missing_count > 0
"""

TARGET_DISTRIBUTION_SQL = """
WITH rated AS (
    SELECT overall, min(overall) OVER () AS lo, max(overall) OVER () AS hi FROM players WHERE overall IS NOT NULL),
counts AS (
    SELECT if(lo = hi, 5, greatest(1, ceil(10 * (overall::BIGINT - lo) / (hi::BIGINT - lo))))::INT AS bin, count(*) AS n
    FROM rated GROUP BY ALL),
spans AS (
    SELECT DISTINCT if(lo = hi, 0.001::DOUBLE * if(lo = 0, 1, abs(lo)), 0) AS margin, lo - margin AS low,
        hi::DOUBLE - lo + 2 * margin AS span
    FROM rated)
SELECT bin, if(bin = 1 AND margin = 0, low - 0.001 * span, low + (bin - 1) * span / 10) AS lower_edge,
    low + bin * span / 10 AS upper_edge, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM spans) LEFT JOIN counts USING (bin)
"""

RECORDS_PER_PLAYER_SQL = """
WITH sizes AS (SELECT count(*) AS records, count(DISTINCT game_version) AS editions FROM players GROUP BY player_id)
SELECT records, count(*) AS players, count(*) / (SELECT count(*) FROM sizes) AS player_share,
    records * count(*) / (SELECT count(*) FROM players) AS row_share, avg(editions) AS mean_editions
FROM sizes GROUP BY records
"""

DUPLICATE_RECORDS_SQL = """
SELECT player_id, game_version, game_update, long_name, overall, copies, copies - 1 AS extra_rows
FROM (SELECT *, count(*) AS copies FROM players GROUP BY ALL) WHERE copies > 1
"""

FEATURE_STATISTICS_SQL = f"""
WITH {LABELLED_CTE}, {FEATURE_SPEC_CTE},
cells AS (
    SELECT population, feature AS column_name, {FEATURE_VALUE_EXPR} AS cell
    FROM labelled JOIN specification USING (population) WHERE feature <> 'preferred_foot'
    UNION ALL SELECT population, 'overall', overall FROM labelled)
SELECT population, column_name, count(*) - count(cell) AS missing_count, count(cell) - count(x) AS infinite_count,
    count(x) AS finite_count, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    median(x) AS median_value, stddev_samp(x) AS std_value
FROM (SELECT *, if(isfinite(cell), cell, NULL) AS x FROM cells) GROUP BY ALL
"""

UNEXPECTED_CATEGORIES_SQL = f"""
WITH {LABELLED_CTE}
SELECT population, preferred_foot, count(*) AS row_count, count(DISTINCT player_id) AS players
FROM labelled WHERE preferred_foot NOT IN ('Right', 'Left') GROUP BY ALL
"""

TARGET_CORRELATIONS_SQL = f"""
WITH {LABELLED_CTE}, {FEATURE_SPEC_CTE},
cells AS (
    FROM (SELECT population, overall, {", ".join(f"{name}::DOUBLE AS {name}" for name in _CANDIDATE_COLUMNS)} FROM labelled)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(_CANDIDATE_COLUMNS)}))),
paired AS (
    SELECT *, if(overall BETWEEN 0 AND 100 AND isfinite(cell), cell, NULL) AS x, if(x IS NULL, NULL, overall) AS y
    FROM cells)
SELECT population, column_name, count(x) AS pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    (population, column_name) IN (SELECT (population, feature) FROM specification) AS is_feature
FROM paired GROUP BY population, column_name
"""

CROSS_POPULATION_PLAYERS_SQL = f"""
WITH {LABELLED_CTE},
spans AS (SELECT player_id, population, count(*) AS n, min(game_version) AS lo, max(game_version) AS hi
    FROM labelled GROUP BY ALL)
SELECT player_id, keeper.n AS goalkeeper_rows, other.n AS outfield_rows, keeper.lo AS first_goalkeeper_version,
    keeper.hi AS last_goalkeeper_version, other.lo AS first_outfield_version, other.hi AS last_outfield_version
FROM spans AS keeper JOIN spans AS other USING (player_id)
WHERE keeper.population = 'goalkeeper' AND other.population = 'outfield'
"""
