"""DuckDB SQL for the CSV ingestion queries."""

from pitchwork.domain import ALL_FEATURES
from pitchwork.functions.csv_fields import NULL_TOKENS
from pitchwork.plans.shared_sql import to_sql_string_list

_INTEGER_PATTERN = "' *[+-]?[0-9]+ *'"
_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_FIELD_PATTERN = '"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|'
_QUOTED_FIELD_PATTERN = """'(?s)^"((?:[^"]|"")*)"(.*)$'"""

_PARSED_CTES = f"""cut AS (
    SELECT *, regexp_full_match(',' || line, '(?:,(?:{_FIELD_PATTERN}))*') AS closed,
        list_transform(regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1), lambda raw:
            CASE WHEN starts_with(raw, '"')
            THEN replace(regexp_extract(raw, {_QUOTED_FIELD_PATTERN}, 1), '""', '"') || regexp_extract(raw, {_QUOTED_FIELD_PATTERN}, 2)
            ELSE raw END) AS texts
    FROM player_lines),
files AS (
    SELECT file_name, any_value(texts) FILTER (line_no = 1 AND line <> '') AS header,
        count(*) FILTER (line_no <> 1 AND line <> '') AS row_count,
        coalesce(bool_and(closed) AND max(len(texts)) <= len(header), false) AS readable
    FROM cut GROUP BY file_name),
data AS (
    SELECT file_name, line_no, header,
        list_transform(texts, lambda x: CASE WHEN NOT list_contains({to_sql_string_list(NULL_TOKENS)}, x) THEN x END) AS fields
    FROM cut JOIN files USING (file_name) WHERE readable AND line_no <> 1 AND line <> '')"""


def _text_field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _numeric_field(name: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({_text_field(name)}, {pattern}), try_cast({_text_field(name)} AS {sql_type}), NULL) AS {name}"


_INGESTED_CTES = f"""{_PARSED_CTES},
ingested AS (
    SELECT file_name, line_no, {_numeric_field("player_id", _INTEGER_PATTERN, "BIGINT")}, {_numeric_field("game_version", _INTEGER_PATTERN, "INT")},
        {_numeric_field("game_update", _INTEGER_PATTERN, "INT")}, {_text_field("long_name")} AS long_name, {_text_field("club_name")} AS club_name,
        {_text_field("player_positions")} AS player_positions, {_text_field("preferred_foot")} AS preferred_foot,
        {_numeric_field("overall", _DECIMAL_PATTERN, "DOUBLE")}, {_numeric_field("mentality_composure", _DECIMAL_PATTERN, "DOUBLE")},
        CASE WHEN list_contains(header, 'player_positions')
                THEN if(starts_with(player_positions, 'GK'), 'goalkeeper', 'outfield')
            WHEN list_contains(header, 'club_position')
                THEN if({_text_field("club_position")} = 'GK', 'goalkeeper', 'outfield') END AS population
    FROM data)"""

INGESTED_RECORDS_SQL = f"WITH {_INGESTED_CTES} SELECT * FROM ingested"

FILE_VERDICTS_SQL = f"""
WITH {_PARSED_CTES},
contents AS (
    SELECT file_name, count(target) AS targets, bool_or(NOT regexp_full_match(target, {_DECIMAL_PATTERN})) AS textual,
        bool_or(try_cast(target AS DOUBLE) NOT BETWEEN 0 AND 100) AS wild,
        bool_or(foot NOT IN ('Right', 'Left')) AS odd_foot
    FROM (SELECT file_name, {_text_field("overall")} AS target, {_text_field("preferred_foot")} AS foot FROM data) GROUP BY ALL),
described AS (
    SELECT *, list_contains(header, 'overall') AS has_target, list_sort(list_filter(
        {to_sql_string_list(["player_id", "overall", *ALL_FEATURES])}, lambda x: NOT list_contains(header, x))) AS lacking
    FROM files LEFT JOIN contents USING (file_name))
SELECT file_name,
    CASE WHEN NOT readable THEN 'unreadable' WHEN row_count = 0 THEN 'no_rows' WHEN NOT has_target THEN 'no_target'
        WHEN textual THEN 'target_not_numeric' WHEN wild THEN 'target_out_of_range'
        WHEN NOT list_has_any(header, ['player_positions', 'club_position']) THEN 'no_position_column'
        WHEN len(lacking) > 0 THEN 'missing_columns' WHEN targets = 0 THEN 'no_target_values'
        WHEN odd_foot THEN 'unexpected_foot' ELSE 'ok' END AS verdict,
    if(readable, lacking, NULL) AS missing_columns, if(readable, row_count, NULL) AS row_count,
    if(readable, len(header), NULL)::INT AS column_count,
    if(readable AND has_target, row_count - coalesce(targets, 0), NULL) AS missing_targets
FROM described
"""

COLUMN_TYPES_SQL = f"""
WITH {_PARSED_CTES},
cells AS (
    SELECT file_name, column_no, header[column_no] AS column_name, fields[column_no] AS cell
    FROM (SELECT *, unnest(range(1, len(header) + 1))::INT AS column_no FROM data))
SELECT file_name, column_no, column_name, count(*) - count(cell) AS missing_count,
    CASE WHEN missing_count = 0 AND bool_and(regexp_full_match(cell, {_INTEGER_PATTERN})) THEN 'integer'
        WHEN coalesce(bool_and(regexp_full_match(cell, {_DECIMAL_PATTERN})), true) THEN 'float'
        ELSE 'text' END AS inferred_type,
    inferred_type <> 'text' AS is_numeric
FROM cells GROUP BY file_name, column_no, column_name
"""

MERGED_RECORDS_SQL = f"""
WITH {_INGESTED_CTES},
delivered AS (
    SELECT * FROM ingested WHERE player_id IS NOT NULL AND game_version IS NOT NULL AND game_update IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id, game_version, game_update ORDER BY file_name DESC, line_no DESC) = 1),
earlier AS (SELECT DISTINCT ON (player_id, game_version, game_update) *, true AS known FROM players)
SELECT player_id, game_version, game_update,
    CASE WHEN file_name IS NULL THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END AS action,
    if(file_name IS NULL, earlier.overall::DOUBLE, delivered.overall) AS overall,
    if(file_name IS NULL, earlier.player_positions, delivered.player_positions) AS player_positions,
    if(file_name IS NULL, earlier.preferred_foot, delivered.preferred_foot) AS preferred_foot, file_name AS source_file
FROM earlier FULL JOIN delivered USING (player_id, game_version, game_update)
"""
