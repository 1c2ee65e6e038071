"""Validation of the checkpoint log, which records the metadata of each save but not its weights."""

from pyspark.sql import DataFrame

from pitchwork.domain import CHECKPOINT_VERSION, MODEL_CLASS, POPULATIONS, STATE_VERSION
from pitchwork.functions.paths import normalized_segments
from pitchwork.functions.sql import (
    all_matches,
    all_of,
    is_not_true,
    first_match,
    aliased_columns,
    is_in,
)

# Required checkpoint metadata fields and the types that validation reads them as.
METADATA_FIELDS = {
    "checkpoint_schema_version": "int",
    "population": "string",
    "model_class": "string",
    "experiment_config": "struct<experiment_name: string>",
    "input_features": "int",
    "input_feature_count": "int",
    "feature_names": "array<string>",
    "target_col": "string",
    "group_col": "string",
    "preprocessing_schema_version": "int",
    "preprocessing_state": "struct<schema_version: int, feature_names: array<string>>",
    "model_config": "struct<model_class: string, input_size: int, hidden_size1: int, hidden_size2: int>",
}
SAVE_FIELDS = {
    "metadata": "struct<"
    + ", ".join(f"{name}: {data_type}" for name, data_type in METADATA_FIELDS.items())
    + ">",
    "layer_shapes": "array<array<int>>",
    "optimizer_steps": "bigint",
    "best_epoch": "int",
    "best_val_mae": "double",
}

_REQUIRED = [*SAVE_FIELDS, *(f"metadata.{name}" for name in METADATA_FIELDS)]
_INPUTS, _FIRST, _SECOND = (
    f"metadata.model_config.{field}"
    for field in ("input_size", "hidden_size1", "hidden_size2")
)

# Maps each failure verdict to the conditions a checkpoint must meet to pass that check, in evaluation order.
_REQUIREMENTS = {
    "incomplete": [f"{name} IS NOT NULL" for name in _REQUIRED],
    "bad_version": [f"metadata.checkpoint_schema_version = {CHECKPOINT_VERSION}"],
    "bad_population": [is_in("metadata.population", POPULATIONS)],
    "bad_class": [f"metadata.model_class = '{MODEL_CLASS}'"],
    "bad_names": [
        "metadata.target_col != ''",
        "metadata.group_col != ''",
        "size(metadata.feature_names) > 0",
        "forall(metadata.feature_names, name -> name IS NOT NULL)",
    ],
    "bad_count": [
        "metadata.input_features > 0",
        "metadata.input_features = metadata.input_feature_count",
    ],
    "bad_config": [
        "metadata.model_config.model_class = metadata.model_class",
        "metadata.preprocessing_state.schema_version = metadata.preprocessing_schema_version",
        f"{_INPUTS} = size(metadata.feature_names)",
    ],
    "bad_shapes": [
        f"{_FIRST} > 0",
        f"{_SECOND} > 0",
        f"layer_shapes = array(array({_FIRST}, {_INPUTS}), array({_SECOND}, {_FIRST}), array(1, {_SECOND}))",
    ],
    "bad_state": [
        f"metadata.preprocessing_state.schema_version = {STATE_VERSION}",
        "metadata.preprocessing_state.feature_names = metadata.feature_names",
    ],
}


def validate_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Add each checkpoint's ``verdict`` (the first failed check, or 'ok') and all its ``missing_fields``."""
    verdict = first_match(
        {label: is_not_true(all_of(rules)) for label, rules in _REQUIREMENTS.items()},
        otherwise="ok",
    )
    missing_fields = all_matches({name: f"{name} IS NULL" for name in _REQUIRED})
    return checkpoints.select(
        "*", *aliased_columns(verdict=verdict, missing_fields=missing_fields)
    )


def relativize_paths(checkpoints: DataFrame) -> DataFrame:
    """Return each checkpoint's path relative to its project root, or its basename if it is outside the root."""
    full_path = "if(startswith(checkpoint_path, '/'), checkpoint_path, project_root || '/' || checkpoint_path)"
    distinct_paths = checkpoints.select(
        "save_id", "checkpoint_path", "project_root"
    ).distinct()
    resolved = distinct_paths.select(
        "save_id",
        *aliased_columns(
            path=normalized_segments(full_path),
            root=normalized_segments("project_root"),
        ),
    )
    is_inside_root = "slice(path, 1, size(root)) = root"
    relative_path = "coalesce(nullif(array_join(slice(path, size(root) + 1, size(path)), '/'), ''), '.')"
    basename = "coalesce(try_element_at(path, -1), '')"
    return resolved.select(
        "save_id",
        *aliased_columns(
            inside_root=is_inside_root,
            portable_path=f"if({is_inside_root}, {relative_path}, {basename})",
        ),
    )
