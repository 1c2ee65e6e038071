"""Common table expressions shared by the DuckDB queries. Each table must be registered as a view of the same name."""

from pitchwork.domain import ALL_FEATURES, FEATURES, FOOT


def to_sql_string_list(values) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def r2(error: str, actual: str) -> str:
    return f"""CASE WHEN min({actual}) = max({actual}) THEN (max(abs({error})) = 0)::DOUBLE
        ELSE 1 - sum(({error}) * ({error})) / (var_pop({actual}) * count(*)) END"""


LABELLED_CTE = """labelled AS (
    SELECT *, CASE WHEN starts_with(player_positions, 'GK') THEN 'goalkeeper' ELSE 'outfield' END AS population,
        coalesce(preferred_foot IN ('Right', 'Left'), true) AND NOT coalesce(isinf(mentality_composure), false)
            AS scorable
    FROM players)"""

SPLIT_CTE = f"""{LABELLED_CTE},
usable AS (SELECT * FROM labelled WHERE scorable AND overall BETWEEN 0 AND 100),
ranked_players AS (
    SELECT *, row_number() OVER (PARTITION BY population ORDER BY md5('42:' || player_id), player_id) AS place,
        count(*) OVER (PARTITION BY population) AS total, (15 * total + 99) // 100 AS tested
    FROM (SELECT DISTINCT population, player_id FROM usable)),
placed AS (
    SELECT population, player_id, CASE WHEN place <= tested THEN 'test'
        WHEN place <= tested + (3 * (total - tested) + 16) // 17 THEN 'val' ELSE 'train' END AS split
    FROM ranked_players),
records AS (SELECT * FROM usable JOIN placed USING (population, player_id))"""

# One row per population and feature, with a 1-based feature index.
FEATURE_SPEC_CTE = "specification AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{population}' AS population, unnest({to_sql_string_list(features)}) AS feature,
            unnest(range(1, {len(features) + 1}))::INT AS feature_index"""
        for population, features in FEATURES.items()
    )
)


def _raw_feature_expr(name: str) -> str:
    return (
        f"({FOOT} = 'Right')::DOUBLE"
        if name == FOOT
        else f"nullif({name}::DOUBLE, 'NaN'::DOUBLE)"
    )


# Per record: the value of the feature named in the ``feature`` column, and the population-specific raw feature vector.
FEATURE_VALUE_EXPR = (
    "CASE feature "
    + " ".join(f"WHEN '{name}' THEN {_raw_feature_expr(name)}" for name in ALL_FEATURES)
    + " END"
)
RAW_FEATURES_EXPR = "CASE population {} END".format(
    " ".join(
        f"WHEN '{population}' THEN [{', '.join(map(_raw_feature_expr, features))}]"
        for population, features in FEATURES.items()
    )
)

SCALED_FEATURES_EXPR = (
    "list_transform(raw, lambda x, i: (coalesce(x, fills[i]) - means[i]) / scales[i])"
)


def build_scored_cte(source_sql: str) -> str:
    """Build the ``scored`` CTE: the source records with scaled features ``z`` and a prediction per model stage."""
    return f"""inputs AS (
        SELECT *, {SCALED_FEATURES_EXPR} AS z
        FROM (SELECT *, {RAW_FEATURES_EXPR} AS raw FROM {source_sql}) JOIN official_models USING (population)),
    first_layer AS (
        SELECT *, list_transform(w1, lambda w, i: greatest(0, list_dot_product(w, z) + b1[i])) AS h1 FROM inputs),
    second_layer AS (
        SELECT *, list_transform(w2, lambda w, i: greatest(0, list_dot_product(w, h1) + b2[i])) AS h2 FROM first_layer),
    scored AS (
        SELECT *, list_dot_product(w3, h2) + b3 AS predicted_overall, predicted_overall - overall AS error
        FROM second_layer)"""


VALID_PREDICTION_CONDITION = """coalesce(player_id IS NOT NULL AND isfinite(actual_overall) AND isfinite(predicted_overall)
    AND isfinite(error) AND isfinite(absolute_error), false)"""

VALID_PREDICTIONS_CTE = f"""valid AS (
    SELECT *, predicted_overall - actual_overall AS residual FROM predictions
    WHERE population IN ('goalkeeper', 'outfield') AND {VALID_PREDICTION_CONDITION})"""

RATING_BANDS_CTE = f"""{VALID_PREDICTIONS_CTE},
banded AS (
    SELECT *, 1 + (actual_overall > 59.999::DOUBLE)::INT + (actual_overall > 69.999::DOUBLE)::INT
            + (actual_overall > 79.999::DOUBLE)::INT + (actual_overall > 89.999::DOUBLE)::INT AS band_order,
        ['<60', '60-69', '70-79', '80-89', '90+'][band_order] AS rating_range
    FROM valid)"""

ERROR_METRIC_EXPRS = (
    "avg(error) AS mean_error, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"
)


def build_early_stopping_cte(trials_sql: str = "trials") -> str:
    """Build the ``walked`` CTE: each trial's epochs up to early stopping, as set by its ``patience``.

    Each epoch has ``improved`` and ``stops`` flags.
    """
    return f"""logged AS (
        SELECT *, CASE WHEN isfinite(val_mae) THEN val_mae END AS finite_mae
        FROM (SELECT DISTINCT ON (trial_id, epoch) * FROM epoch_logs) JOIN {trials_sql} USING (trial_id)
        WHERE epoch <= epochs),
    marked AS (
        SELECT *, finite_mae IS NOT NULL AND coalesce(finite_mae < min(finite_mae) OVER (
            PARTITION BY trial_id, patience ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
            AS improved, min(finite_mae) OVER (PARTITION BY trial_id, patience) AS lowest_logged
        FROM logged),
    streaks AS (
        SELECT *, count(*) FILTER (improved) OVER (PARTITION BY trial_id, patience ORDER BY epoch) AS streak
        FROM marked),
    decided AS (
        SELECT *, patience IS NOT NULL AND greatest(patience, 1) <=
            count(*) FILTER (NOT improved) OVER (PARTITION BY trial_id, patience, streak ORDER BY epoch) AS stops
        FROM streaks),
    walked AS (
        SELECT * FROM decided
        QUALIFY epoch <= coalesce(min(epoch) FILTER (stops) OVER (PARTITION BY trial_id, patience), epoch))"""


def _typed_json_expr(document: str, path: str, json_types: str, sql_type: str) -> str:
    return f"if(json_type({document}, '${path}') IN ({json_types}), try_cast({document} ->> '${path}' AS {sql_type}), NULL)"


def json_integer(document: str, path: str) -> str:
    return _typed_json_expr(document, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def json_number(document: str, path: str) -> str:
    return _typed_json_expr(document, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def json_text(document: str, path: str) -> str:
    return _typed_json_expr(document, path, "'VARCHAR'", "VARCHAR")


def json_flag(document: str, path: str) -> str:
    return _typed_json_expr(document, path, "'BOOLEAN'", "BOOLEAN")


def json_list(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '${path}') = 'ARRAY' THEN json_extract({document}, '${path}[*]') END"


# ``documents`` parses each run's evaluation and training JSON; ``sections`` extracts each population's part of both.
SECTIONS_CTE = """documents AS (
    SELECT *, CASE WHEN json_valid(evaluation_json) THEN evaluation_json END::JSON AS evaluation,
        CASE WHEN json_valid(training_json) THEN training_json END::JSON AS training,
        coalesce(json_type(evaluation) = 'OBJECT' AND json_type(training) = 'OBJECT', false) AS readable
    FROM eval_runs),
sections AS (
    SELECT *, json_extract(evaluation, '$.populations.' || population) AS section,
        json_extract(section, '$.training_history') AS history, json_extract(training, '$.' || population) AS entry
    FROM (SELECT *, unnest(['goalkeeper', 'outfield']) AS population FROM documents))"""
