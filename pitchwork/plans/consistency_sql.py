"""DuckDB SQL for the consistency checks."""

from pitchwork.domain import FEATURES
from pitchwork.plans.shared_sql import (
    VALID_PREDICTION_CONDITION,
    SECTIONS_CTE,
    json_flag,
    json_integer,
    json_list,
    json_number,
    json_text,
    to_sql_string_list,
)

_HEADER_OK = """prediction_header IS NOT DISTINCT FROM
    'player_id,actual_overall,predicted_overall,error,absolute_error,population'"""
_SERIES = (
    "train_loss",
    "validation_loss",
    "validation_mae",
    "validation_rmse",
    "validation_r2",
)


def _exceeds_tolerance(left: str, right: str, tolerance: str) -> str:
    return f"coalesce(abs({left} - {right}) > {tolerance} * greatest(1, abs({left}), abs({right})), true)"


def _json_type_mismatch(expected_type: str, document: str, *paths: str) -> str:
    return " OR ".join(
        f"json_type({document}, {path}) IS DISTINCT FROM '{expected_type}'"
        for path in paths
    )


_MISSING_COMPARISON = _json_type_mismatch(
    "OBJECT", "evaluation", "'$.comparison.' || population"
)
_MISSING_SECTION = _json_type_mismatch(
    "OBJECT", "section", "'$.metrics'", "'$.error_analysis'", "'$.training_history'"
)
_MISSING_LIST = _json_type_mismatch(
    "ARRAY",
    "section",
    "'$.error_analysis.rating_ranges'",
    "'$.error_analysis.largest_absolute_errors'",
)

DOCUMENT_STATUS_SQL = f"""
WITH {SECTIONS_CTE}
SELECT run_id, CASE WHEN bool_or(evaluation_json IS NULL) THEN 'missing'
    WHEN bool_or(evaluation IS NULL) THEN 'not_json'
    WHEN bool_or(json_type(evaluation) <> 'OBJECT') THEN 'not_object'
    WHEN bool_or({json_number("evaluation", ".schema_version")} IS DISTINCT FROM 1) THEN 'bad_version'
    WHEN bool_or({_MISSING_COMPARISON} OR {_MISSING_SECTION}) THEN 'missing_section'
    WHEN bool_or({json_integer("section", ".metrics.test_samples")} IS NULL) THEN 'bad_samples'
    WHEN bool_or({_MISSING_LIST}) THEN 'missing_list' ELSE 'ok' END AS status
FROM sections GROUP BY run_id
"""

ABSOLUTE_PATHS_SQL = rf"""
WITH RECURSIVE {SECTIONS_CTE},
nodes AS (
    SELECT run_id, unnest(['evaluation', 'training']) AS document, '$' AS location,
        unnest([evaluation, training]) AS node
    FROM documents
    UNION ALL
    SELECT run_id, document, location || unnest(steps), unnest(children)
    FROM (
        SELECT *, if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')) AS children,
            if(json_type(node) = 'OBJECT', list_transform(json_keys(node), lambda name: '.' || name),
                list_transform(range(len(children)), lambda place: '[' || place || ']')) AS steps
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')))
SELECT run_id, document, location, {json_text("node", "")} AS path_text FROM nodes
WHERE regexp_matches(path_text, '^([A-Za-z]:[\\/]|[\\/][\\/]?[^\\/\t-\r\x85\pZ])')
"""

HISTORY_VIOLATIONS_SQL = f"""
WITH {SECTIONS_CTE},
claims AS (
    SELECT *, {json_integer("history", ".epochs_completed")} AS epochs,
        {json_integer("history", ".best_epoch")} AS best,
        [{", ".join(f"coalesce(len({json_list('history', '.' + name)}), 0)" for name in _SERIES)}] AS lengths,
        ({json_list("history", ".validation_mae")})[best] AS at_best,
        {json_number("history", ".best_validation_mae")} AS best_mae
    FROM sections WHERE readable),
broken AS (
    SELECT run_id, population, unnest(CASE
        WHEN list_distinct(lengths) IS DISTINCT FROM [epochs] THEN ['history_length']
        WHEN NOT coalesce(best BETWEEN 1 AND epochs, false) THEN ['best_epoch_range']
        ELSE [
            if({_exceeds_tolerance(json_number("at_best", ""), "best_mae", "1e-9")}, 'best_mae', NULL),
            if(epochs IS DISTINCT FROM {json_integer("entry", ".epochs_completed")}, 'epochs_completed', NULL),
            if(best IS DISTINCT FROM {json_integer("entry", ".best_epoch")}, 'best_epoch', NULL),
            if({json_flag("history", ".stopped_early")} IS DISTINCT FROM
                {json_flag("entry", ".early_stopping.stopped_early")}, 'stopped_early', NULL)] END) AS rule
    FROM claims)
SELECT * FROM broken WHERE rule IS NOT NULL
"""


def _extract_scores(document: str, path: str) -> str:
    return ", ".join(
        json_number(document, f"{path}.{metric}") for metric in ("mae", "rmse", "r2")
    )


METRIC_VIOLATIONS_SQL = f"""
WITH {SECTIONS_CTE},
pairs AS (
    SELECT run_id, population, unnest(['mae', 'rmse', 'r2']) AS metric,
        unnest([{_extract_scores("section", ".metrics")}]) AS evaluated, unnest([{_extract_scores("entry", ".test")}]) AS recorded
    FROM sections WHERE readable)
SELECT * FROM pairs WHERE {_exceeds_tolerance("evaluated", "recorded", "1e-6")}
"""

REPRODUCTION_VIOLATIONS_SQL = f"""
WITH {SECTIONS_CTE},
results AS (
    SELECT run_id, reference_run_id, population,
        unnest(['test_mae', 'test_rmse', 'test_r2', 'best_epoch', 'best_validation_mae']) AS measure,
        unnest([{_extract_scores("entry", ".test")}, {json_integer("entry", ".best_epoch")},
            {json_number("entry", ".best_validation_mae")}]) AS figure
    FROM sections WHERE json_type(training) = 'OBJECT')
SELECT own.run_id, population, measure, own.reference_run_id, own.figure AS new_value, other.figure AS reference_value
FROM results AS own JOIN results AS other USING (population, measure)
WHERE other.run_id = own.reference_run_id AND {_exceeds_tolerance("own.figure", "other.figure", "1e-9")}
"""

FEATURE_VIOLATIONS_SQL = f"""
WITH {SECTIONS_CTE},
models AS (
    SELECT run_id, population, {json_integer("section", ".checkpoint_metadata.input_feature_count")} AS width,
        list_transform({json_list("section", ".checkpoint_metadata.feature_names")},
            lambda item: {json_text("item", "")}) AS stored_names,
        if(population = 'goalkeeper', {to_sql_string_list(FEATURES["goalkeeper"])}, {to_sql_string_list(FEATURES["outfield"])}) AS wanted
    FROM sections WHERE json_type(evaluation) = 'OBJECT')
SELECT run_id, population, 'feature_order' AS rule, len(stored_names) AS stored_count
FROM models WHERE stored_names IS DISTINCT FROM wanted
UNION ALL SELECT run_id, population, 'feature_count', width FROM models WHERE width IS DISTINCT FROM len(wanted)
"""

PREDICTION_FAULTS_SQL = f"""
WITH checked AS (SELECT *, {VALID_PREDICTION_CONDITION} AS intact, predicted_overall - actual_overall AS e FROM predictions)
SELECT run_id, {_HEADER_OK} AS header_ok, count(intact) AS row_count,
    if(header_ok, count(*) FILTER (NOT intact), NULL) AS not_finite_rows,
    if(header_ok, count(*) FILTER (intact AND abs(e - error) > 1e-6 + 1e-5 * abs(error)), NULL) AS error_mismatch_rows,
    if(header_ok, count(*) FILTER (intact AND abs(abs(e) - absolute_error) > 1e-6 + 1e-5 * abs(absolute_error)), NULL)
        AS absolute_mismatch_rows
FROM eval_runs FULL JOIN checked USING (run_id) GROUP BY run_id, prediction_header
"""

PREDICTION_COUNTS_SQL = f"""
WITH {SECTIONS_CTE},
slots AS (
    SELECT run_id, unnest(['goalkeeper', 'outfield']) AS population
    FROM (SELECT run_id FROM eval_runs UNION SELECT run_id FROM predictions)),
counts AS (SELECT run_id, population, count(*) AS n FROM predictions GROUP BY ALL)
SELECT run_id, population, coalesce(n, 0) AS row_count,
    {json_integer("section", ".metrics.test_samples")} AS expected_rows,
    CASE WHEN expected_rows IS NULL THEN 'no_expectation' WHEN row_count < expected_rows THEN 'too_few'
        WHEN row_count > expected_rows THEN 'too_many' ELSE 'ok' END AS status
FROM slots LEFT JOIN counts USING (run_id, population) LEFT JOIN sections USING (run_id, population)
"""

POPULATION_OVERLAP_SQL = """
SELECT run_id, player_id, count(*) FILTER (population = 'goalkeeper') AS goalkeeper_rows,
    count(*) FILTER (population = 'outfield') AS outfield_rows
FROM predictions WHERE player_id IS NOT NULL GROUP BY ALL HAVING goalkeeper_rows > 0 AND outfield_rows > 0
"""

UNKNOWN_POPULATIONS_SQL = """
SELECT run_id, population, count(*) AS row_count, count(DISTINCT player_id) AS players
FROM predictions WHERE population IS NULL OR population NOT IN ('goalkeeper', 'outfield') GROUP BY ALL
"""

_PREDICTION_CHECK_CTES = f"""faults AS ({PREDICTION_FAULTS_SQL}), strays AS ({UNKNOWN_POPULATIONS_SQL}),
tallies AS (
    SELECT run_id, max(row_count) FILTER (population = 'goalkeeper') AS goalkeeper_rows,
        max(row_count) FILTER (population = 'outfield') AS outfield_rows, count(*) FILTER (status <> 'ok') AS miscounted
    FROM ({PREDICTION_COUNTS_SQL}) GROUP BY run_id)"""

RUN_ADMISSION_SQL = f"""
WITH {_PREDICTION_CHECK_CTES}, checked_documents AS ({DOCUMENT_STATUS_SQL})
SELECT run_id, CASE WHEN checked_documents.status <> 'ok' THEN 'bad_document' WHEN NOT header_ok THEN 'bad_header'
        WHEN row_count = 0 THEN 'no_rows' WHEN not_finite_rows > 0 THEN 'not_finite'
        WHEN run_id IN (SELECT run_id FROM strays) THEN 'unknown_population'
        WHEN 0 IN (goalkeeper_rows, outfield_rows) THEN 'empty_population'
        WHEN miscounted > 0 THEN 'count_mismatch' ELSE 'ok' END AS status,
    goalkeeper_rows, outfield_rows
FROM checked_documents JOIN faults USING (run_id) JOIN tallies USING (run_id)
"""

_AREA_QUERIES = {
    "path": ABSOLUTE_PATHS_SQL,
    "history": HISTORY_VIOLATIONS_SQL,
    "metric": METRIC_VIOLATIONS_SQL,
    "reference": REPRODUCTION_VIOLATIONS_SQL,
    "feature": FEATURE_VIOLATIONS_SQL,
}
_AREA_ROWS = " UNION ALL ".join(
    f"SELECT run_id, '{area}' AS area, 1 AS n FROM ({sql})"
    for area, sql in _AREA_QUERIES.items()
)
_AREA_COUNTS = ", ".join(
    f"if(readable, coalesce(sum(n) FILTER (area = '{area}'), 0), NULL)::BIGINT AS {area}_problems"
    for area in (*_AREA_QUERIES, "prediction")
)

RUN_PROBLEM_COUNTS_SQL = f"""
WITH {SECTIONS_CTE}, {_PREDICTION_CHECK_CTES},
problems AS (
    {_AREA_ROWS}
    UNION ALL SELECT run_id, 'prediction', if(header_ok, sign(not_finite_rows) + sign(error_mismatch_rows)
        + sign(absolute_mismatch_rows) + miscounted + (run_id IN (SELECT run_id FROM strays))::INT
        + (run_id IN (SELECT run_id FROM ({POPULATION_OVERLAP_SQL})))::INT, 1)
    FROM faults JOIN tallies USING (run_id))
SELECT run_id, readable, {_AREA_COUNTS}, readable AND sum(n) = 0 AS consistent
FROM documents JOIN problems USING (run_id) GROUP BY run_id, readable
"""
