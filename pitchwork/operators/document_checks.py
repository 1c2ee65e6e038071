"""Consistency checks for a run's documents. Each takes parsed runs and returns one row per violation."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer

from pitchwork.domain import FEATURES
from pitchwork.functions.json_values import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    TEXT,
    JsonSchema,
    is_object,
    list_size,
    get_typed_value,
)
from pitchwork.functions.numeric import is_close
from pitchwork.functions.paths import is_absolute_path
from pitchwork.functions.sql import (
    all_matches,
    all_of,
    any_of,
    array_of,
    case_when,
    is_not_true,
    literal,
    struct_of,
)
from pitchwork.operators.documents import (
    POPULATION_PLACEHOLDER,
    HISTORY_SCHEMA,
    METRICS_SCHEMA,
    SCORES,
    SECTION_PATH,
    SERIES,
    explode_populations,
    select_fields,
    section_field,
)
from pitchwork.operators.skew import lookup_join

BOTH_READABLE = all_of([is_object("evaluation"), is_object("training")])

# Values copied between documents must match within EXACT_TOLERANCE, and recomputed ones within RECOMPUTED_TOLERANCE.
EXACT_TOLERANCE = 1e-9
RECOMPUTED_TOLERANCE = 1e-6

# Matches the start of a string in raw JSON that could be an absolute path, even if it uses escape sequences.
_PATH_PREFIX_PATTERN = r'"(?:[A-Za-z]:?)?[\\/]'


def _training_field(key: str, schema: JsonSchema) -> str:
    """Build SQL that extracts a field from a population's entry in the training record."""
    return get_typed_value("training", f"$.{POPULATION_PLACEHOLDER}.{key}", schema)


def absolute_paths(parsed_runs: DataFrame) -> DataFrame:
    """Find string values that look like absolute paths, at any depth of either document, with their JSON location.

    A regex prefilter on the raw text rules out documents that cannot contain one, so only candidates are parsed.
    """
    unpivot_expr = "stack(2, 'evaluation', to_json(evaluation), 'training', to_json(training)) AS (document, text)"
    may_contain_path = any_of(
        f"{column} RLIKE r'{_PATH_PREFIX_PATTERN}'"
        for column in ("evaluation_json", "training_json")
    )
    candidates = (
        parsed_runs.filter(may_contain_path)
        .selectExpr("run_id", unpivot_expr)
        .filter("text IS NOT NULL")
    )
    extract_paths_udf = arrow_udf(
        _strings_with_separators, "array<struct<location: string, path_text: string>>"
    )
    return candidates.select(
        "run_id", "document", inline_outer(extract_paths_udf("text"))
    ).filter(is_absolute_path("path_text"))


def _strings_with_separators(documents: pa.Array) -> pa.Array:
    def walk(document: object) -> Iterator[tuple[str, str]]:
        stack = [("$", document)]
        while stack:
            location, node = stack.pop()
            if isinstance(node, dict):
                stack += [(f"{location}.{key}", value) for key, value in node.items()]
            elif isinstance(node, list):
                stack += [
                    (f"{location}[{index}]", value) for index, value in enumerate(node)
                ]
            elif isinstance(node, str) and ("/" in node or "\\" in node):
                yield location, node

    matches = [list(walk(json.loads(text))) for text in documents.to_pylist()]
    return pa.array(
        matches,
        pa.list_(pa.struct([("location", pa.string()), ("path_text", pa.string())])),
    )


def history_violations(parsed_runs: DataFrame) -> DataFrame:
    """Find training histories that are internally inconsistent or disagree with the training record.

    A wrong series length or an out-of-range best epoch makes the remaining rules meaningless, so they are skipped.
    """
    training_fields = {
        "epochs_completed": _training_field("epochs_completed", INTEGER),
        "best_epoch": _training_field("best_epoch", INTEGER),
        "stopped_early": _training_field("early_stopping.stopped_early", BOOLEAN),
    }
    sections = explode_populations(
        parsed_runs.filter(BOTH_READABLE),
        lengths=struct_of(
            **{
                name: list_size("evaluation", f"{SECTION_PATH}.training_history.{name}")
                for name in SERIES
            }
        ),
        history=section_field(
            "training_history",
            select_fields(
                HISTORY_SCHEMA,
                "validation_mae",
                "best_validation_mae",
                *training_fields,
            ),
        ),
        record=struct_of(**training_fields),
    )
    lengths_match = all_of(
        f"coalesce(lengths.{name}, 0) = history.epochs_completed" for name in SERIES
    )
    best_epoch_in_range = "history.best_epoch BETWEEN 1 AND history.epochs_completed"
    best_epoch_mae = (
        "get(history.validation_mae, try_cast(history.best_epoch - 1 AS int))"
    )
    mismatch_conditions = {
        "best_mae": f"NOT {is_close(best_epoch_mae, 'history.best_validation_mae', EXACT_TOLERANCE)}",
        **{
            name: f"history.{name} IS DISTINCT FROM record.{name}"
            for name in training_fields
        },
    }
    violations_expr = f"""CASE
        WHEN {is_not_true(lengths_match)} THEN array('history_length')
        WHEN {is_not_true(best_epoch_in_range)} THEN array('best_epoch_range')
        ELSE {all_matches(mismatch_conditions)} END"""
    return sections.selectExpr(
        "run_id", "population", f"explode({violations_expr}) AS rule"
    )


def metric_violations(parsed_runs: DataFrame) -> DataFrame:
    """Find test scores that differ between the evaluation and the training record, or are missing from either."""
    scores_schema = select_fields(METRICS_SCHEMA, *SCORES)
    scores = explode_populations(
        parsed_runs.filter(BOTH_READABLE),
        new=section_field("metrics", scores_schema),
        old=_training_field("test", scores_schema),
    )
    pairs = array_of(
        struct_of(metric=literal(key), evaluated=f"new.{key}", recorded=f"old.{key}")
        for key in SCORES
    )
    comparisons = scores.selectExpr("run_id", "population", f"inline({pairs})")
    return comparisons.filter(
        f"NOT {is_close('evaluated', 'recorded', RECOMPUTED_TOLERANCE)}"
    )


def compare_records(parsed_runs: DataFrame) -> DataFrame:
    """Join the metrics in each run's training record with those of the reference run it should reproduce."""
    metric_exprs = {
        **{f"test_{key}": _training_field(f"test.{key}", NUMBER) for key in SCORES},
        "best_epoch": f"double({_training_field('best_epoch', INTEGER)})",
        "best_validation_mae": _training_field("best_validation_mae", NUMBER),
    }
    results = explode_populations(
        parsed_runs.filter(is_object("training")),
        "reference_run_id",
        new=struct_of(**metric_exprs),
    )
    reference_results = results.selectExpr(
        "run_id AS reference_run_id", "population", "new AS old"
    )
    pairs = array_of(
        struct_of(
            measure=literal(key), new_value=f"new.{key}", reference_value=f"old.{key}"
        )
        for key in metric_exprs
    )
    return (
        lookup_join(
            results.filter("reference_run_id IS NOT NULL"),
            reference_results,
            ["reference_run_id", "population"],
        )
        .selectExpr("*", f"inline({pairs})")
        .select(
            "run_id",
            "population",
            "measure",
            "reference_run_id",
            "new_value",
            "reference_value",
        )
    )


def reproduction_violations(
    parsed_runs: DataFrame, tolerance: float = EXACT_TOLERANCE
) -> DataFrame:
    """Find metrics from :func:`compare_records` that are missing or not within ``tolerance`` of the reference."""
    return compare_records(parsed_runs).filter(
        f"NOT {is_close('new_value', 'reference_value', tolerance)}"
    )


def feature_violations(parsed_runs: DataFrame) -> DataFrame:
    """Find evaluated models whose feature list or feature count does not match their population's."""
    sections = explode_populations(
        parsed_runs.filter(is_object("evaluation")),
        names=section_field("checkpoint_metadata.feature_names", [TEXT]),
        inputs=section_field("checkpoint_metadata.input_feature_count", INTEGER),
    )
    expected = case_when(
        "population",
        {population: literal(names) for population, names in FEATURES.items()},
    )
    rules = [
        struct_of(
            rule="'feature_order'",
            stored_count="bigint(array_size(names))",
            kept=f"names <=> {expected}",
        ),
        struct_of(
            rule="'feature_count'",
            stored_count="inputs",
            kept=f"inputs <=> size({expected})",
        ),
    ]
    return (
        sections.selectExpr("run_id", "population", f"inline({array_of(rules)})")
        .filter("NOT kept")
        .drop("kept")
    )
