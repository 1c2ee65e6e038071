"""DuckDB SQL equivalents of the checkpoint log queries."""

from pitchwork.operators.checkpoint_saves import METADATA_FIELDS

_IS_INCOMPLETE = " OR ".join(
    f"{name} IS NULL"
    for name in (
        *METADATA_FIELDS,
        "layer_shapes",
        "optimizer_steps",
        "best_epoch",
        "best_val_mae",
    )
)

CHECKPOINT_VERDICTS_SQL = f"""
WITH saves AS (
    SELECT *, metadata.*, metadata.model_config.input_size AS width, metadata.model_config.hidden_size1 AS h1,
        metadata.model_config.hidden_size2 AS h2
    FROM checkpoint_saves)
SELECT DISTINCT save_id, run_id, CASE
    WHEN {_IS_INCOMPLETE} THEN 'incomplete'
    WHEN checkpoint_schema_version <> 2 THEN 'bad_version'
    WHEN population NOT IN ('goalkeeper', 'outfield') THEN 'bad_population'
    WHEN model_class <> 'RatingNet' THEN 'bad_class'
    WHEN '' IN (target_col, group_col) OR len(feature_names) = 0 OR list_count(feature_names) < len(feature_names)
        THEN 'bad_names'
    WHEN input_features <= 0 OR input_features <> input_feature_count THEN 'bad_count'
    WHEN model_config.model_class IS DISTINCT FROM model_class OR width IS DISTINCT FROM len(feature_names)
        OR preprocessing_state.schema_version IS DISTINCT FROM preprocessing_schema_version THEN 'bad_config'
    WHEN NOT coalesce(h1 > 0 AND h2 > 0, false) OR layer_shapes IS DISTINCT FROM [[h1, width], [h2, h1], [1, h2]]
        THEN 'bad_shapes'
    WHEN preprocessing_state.schema_version <> 1 OR preprocessing_state.feature_names IS DISTINCT FROM feature_names
        THEN 'bad_state'
    ELSE 'ok' END AS verdict
FROM saves
"""

CHECKPOINT_REGISTRY_SQL = """
SELECT run_id, checkpoint_path, save_id, best_epoch, best_val_mae, metadata.population AS population
FROM checkpoint_saves
QUALIFY row_number() OVER (PARTITION BY run_id, checkpoint_path ORDER BY saved_at DESC, save_id DESC) = 1
"""

# Resolve ".." by keeping a path segment only if no later segment has a lower depth.
PORTABLE_PATHS_SQL = """
WITH saves AS (SELECT DISTINCT save_id, checkpoint_path, project_root FROM checkpoint_saves),
texts AS (
    SELECT save_id, 'root' AS part, string_split(project_root, '/') AS names FROM saves
    UNION ALL SELECT save_id, 'path',
        string_split(if(starts_with(checkpoint_path, '/'), '', project_root || '/') || checkpoint_path, '/')
    FROM saves),
steps AS (
    SELECT *, sum(if(name = '..', -1, 1)) OVER (PARTITION BY save_id, part ORDER BY place) AS depth
    FROM (SELECT save_id, part, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM texts)
    WHERE name NOT IN ('', '.')),
kept AS (
    SELECT * FROM steps
    QUALIFY name <> '..' AND depth = min(depth) OVER (PARTITION BY save_id, part ORDER BY place DESC)),
resolved AS (
    SELECT save_id, coalesce(list(name ORDER BY place) FILTER (part = 'root'), []) AS root,
        coalesce(list(name ORDER BY place) FILTER (part = 'path'), []) AS path
    FROM saves LEFT JOIN kept USING (save_id) GROUP BY save_id)
SELECT save_id, path[:len(root)] = root AS inside_root,
    CASE WHEN NOT inside_root THEN coalesce(path[-1], '') WHEN path = root THEN '.'
        ELSE array_to_string(path[len(root) + 1:], '/') END AS portable_path
FROM resolved
"""
