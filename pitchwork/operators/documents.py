"""Validate run evaluation documents and extract the stored metrics shown in the explorer.

Metrics are returned as stored and never recomputed. Null or wrongly typed values are treated as missing,
and a malformed document affects only its own run.
"""

from pyspark.sql import DataFrame

from pitchwork.domain import (
    DOCUMENT_VERSION,
    GOALKEEPER,
    GROUP,
    OUTFIELD,
    POPULATIONS,
    PREDICTION_VALUES,
    SMALL_SAMPLE_THRESHOLD,
)
from pitchwork.functions.json_values import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    TEXT,
    JsonSchema,
    is_object,
    is_json_integer,
    list_size,
    try_parse_strict,
    get_typed_value,
)
from pitchwork.functions.sql import (
    all_of,
    any_of,
    array_of,
    is_not_true,
    first_match,
    literal,
    aliased_columns,
    is_in,
    struct_of,
    without_codegen,
)
from pitchwork.operators.skew import spread

SCORES = ("mae", "rmse", "r2")
SERIES = (
    "train_loss",
    "validation_loss",
    "validation_mae",
    "validation_rmse",
    "validation_r2",
)

# Schemas for the sections of an evaluation document.
METRICS_SCHEMA = {
    **dict.fromkeys((*SCORES, "mean_error"), NUMBER),
    **dict.fromkeys(
        ("underprediction_count", "overprediction_count", "zero_error_count"), INTEGER
    ),
    **dict.fromkeys(
        ("underprediction_rate", "overprediction_rate", "zero_error_rate"), NUMBER
    ),
    "test_samples": INTEGER,
}
HISTORY_SCHEMA = {
    **{name: [NUMBER] for name in SERIES},
    "best_epoch": INTEGER,
    "best_validation_mae": NUMBER,
    "epochs_completed": INTEGER,
    "stopped_early": BOOLEAN,
}
BAND_SCHEMA = {
    "rating_range": TEXT,
    "samples": INTEGER,
    **dict.fromkeys(("actual_mean", "mean_error", "mae", "rmse"), NUMBER),
}
LARGEST_ERROR_SCHEMA = {
    GROUP: INTEGER,
    **dict.fromkeys(PREDICTION_VALUES, NUMBER),
    "population": TEXT,
}
SPLIT_SIZES_SCHEMA = dict.fromkeys(
    ("train_size", "validation_size", "test_size"), INTEGER
)
COMPARISON_SCHEMA = {**dict.fromkeys(SCORES, NUMBER), "test_samples": INTEGER}

# Replaced with each population name in the expressions passed to :func:`explode_populations`.
POPULATION_PLACEHOLDER = "<population>"
SECTION_PATH = f"$.populations.{POPULATION_PLACEHOLDER}"
_TEST_SAMPLES_PATH = f"{SECTION_PATH}.metrics.test_samples"
TEST_SAMPLES = get_typed_value("evaluation", _TEST_SAMPLES_PATH, INTEGER)


def parse_runs(runs: DataFrame, *documents: str) -> DataFrame:
    """Parse each named document (``evaluation`` or ``training``) into a variant column; null for invalid JSON."""
    parsed_struct = struct_of(
        **{name: try_parse_strict(f"{name}_json") for name in documents}
    )
    # Wrap the parse in a generator so the optimizer cannot duplicate it in every filter and projection that uses it.
    return spread(runs).selectExpr("*", f"inline(array({parsed_struct}))")


def select_fields(schema: dict, *keys: str) -> dict:
    return {key: schema[key] for key in keys}


def section_field(key: str, schema: JsonSchema) -> str:
    """Build an expression that extracts a field from a population's section of the evaluation document."""
    return get_typed_value("evaluation", f"{SECTION_PATH}.{key}", schema)


def for_population(expression: str, population: str) -> str:
    return expression.replace(POPULATION_PLACEHOLDER, population)


def explode_populations(
    parsed_runs: DataFrame, *passthrough_exprs: str, **population_exprs: str
) -> DataFrame:
    """Return two rows per run: ``run_id``, ``passthrough_exprs``, ``population`` and its ``population_exprs`` values."""
    row_template = struct_of(
        population=literal(POPULATION_PLACEHOLDER), **population_exprs
    )
    rows = array_of(
        for_population(row_template, population) for population in POPULATIONS
    )
    return parsed_runs.selectExpr("run_id", *passthrough_exprs, f"inline({rows})")


def _any_population_matches(*conditions: str) -> str:
    return any_of(
        for_population(condition, population)
        for population in POPULATIONS
        for condition in conditions
    )


_OBJECT_PATHS = [
    f"$.comparison.{POPULATION_PLACEHOLDER}",
    *(
        f"{SECTION_PATH}.{key}"
        for key in ("metrics", "error_analysis", "training_history")
    ),
]
_ARRAY_PATHS = [
    f"{SECTION_PATH}.error_analysis.{key}"
    for key in ("rating_ranges", "largest_absolute_errors")
]

# The first validation failure that makes a parsed evaluation document unusable in the explorer, or 'ok'.
DOCUMENT_STATUS = first_match(
    {
        "missing": "evaluation_json IS NULL",
        "not_json": "evaluation IS NULL",
        "not_object": f"NOT {is_object('evaluation')}",
        "bad_version": is_not_true(
            f"{get_typed_value('evaluation', '$.schema_version', NUMBER)} = {DOCUMENT_VERSION}"
        ),
        "missing_section": _any_population_matches(
            *(f"NOT {is_object('evaluation', path)}" for path in _OBJECT_PATHS)
        ),
        "bad_samples": _any_population_matches(
            f"NOT {is_json_integer('evaluation', _TEST_SAMPLES_PATH)}"
        ),
        "missing_list": _any_population_matches(
            *(f"{list_size('evaluation', path)} IS NULL" for path in _ARRAY_PATHS)
        ),
    },
    otherwise="ok",
)


def run_overview(parsed_runs: DataFrame) -> DataFrame:
    """Return dataset size, split settings and stored test metrics per run and population. File paths are excluded."""
    settings = {
        "schema_version": get_typed_value("evaluation", "$.schema_version", INTEGER),
        "dataset_rows": get_typed_value(
            "evaluation", "$.evaluation.dataset_rows", INTEGER
        ),
        "split_random_state": get_typed_value(
            "evaluation", "$.evaluation.split_random_state", INTEGER
        ),
        "test_fraction": get_typed_value(
            "evaluation", "$.evaluation.test_size", NUMBER
        ),
        "validation_fraction": get_typed_value(
            "evaluation", "$.evaluation.validation_size", NUMBER
        ),
    }
    sections = explode_populations(
        parsed_runs,
        f"{struct_of(**settings)} AS settings",
        present=without_codegen(is_object("evaluation", SECTION_PATH)),
        sizes=section_field("split_sizes", SPLIT_SIZES_SCHEMA),
        feature_count=section_field("checkpoint_metadata.input_feature_count", INTEGER),
        metrics=section_field("metrics", METRICS_SCHEMA),
    )
    return sections.filter("present").selectExpr(
        "run_id",
        "population",
        "settings.*",
        "sizes.*",
        "feature_count",
        *(f"metrics.{key}" for key in ("test_samples", *SCORES, "mean_error")),
        f"{all_of(f'metrics.{key} IS NOT NULL' for key in METRICS_SCHEMA)} AS metrics_complete",
    )


def _extract_histories(parsed_runs: DataFrame, *keys: str) -> DataFrame:
    sections = explode_populations(
        parsed_runs,
        history=section_field("training_history", select_fields(HISTORY_SCHEMA, *keys)),
    )
    return sections.select("run_id", "population", "history.*")


def training_summary(parsed_runs: DataFrame) -> DataFrame:
    """Return the stored epoch count, best epoch and early-stopping flag. A missing flag is left null, not inferred."""
    histories = _extract_histories(
        parsed_runs, "train_loss", "best_epoch", "best_validation_mae", "stopped_early"
    )
    return histories.dropna(
        subset=["train_loss", "best_epoch", "best_validation_mae"]
    ).selectExpr(
        "run_id",
        "population",
        "size(train_loss) AS epochs_stored",
        "try_cast(best_epoch AS int) AS best_epoch",
        "best_validation_mae",
        "stopped_early",
    )


def training_curves(parsed_runs: DataFrame) -> DataFrame:
    """Return one row per epoch of each plottable training history, flagging whether its losses allow a log scale."""
    curves = ("train_loss", "validation_loss", "validation_mae")
    completeness_checks = [
        f"size(array_compact({name})) = size({name}) AND size({name}) = size(train_loss)"
        for name in curves
    ]
    is_plottable = all_of(
        [*completeness_checks, "best_epoch BETWEEN 1 AND size(train_loss)"]
    )
    return (
        _extract_histories(parsed_runs, *curves, "best_epoch")
        .filter(is_plottable)
        .selectExpr("*", "array_min(train_loss || validation_loss) > 0 AS log_scale")
        .selectExpr(
            "*", f"posexplode(arrays_zip({', '.join(curves)})) AS (place, point)"
        )
        .selectExpr(
            "run_id",
            "population",
            "place + 1 AS epoch",
            "point.*",
            "place + 1 = best_epoch AS is_best",
            "log_scale",
        )
    )


def _explode_entries(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr("*", "posexplode(entries) AS (place, entry)")
    return exploded.selectExpr("*", "place + 1 AS entry_no")


def stored_rating_bands(parsed_runs: DataFrame) -> DataFrame:
    """Return band summaries numbered in stored order, with their chart's ``drawable`` flag and axis upper limit."""
    band_arrays = explode_populations(
        parsed_runs,
        entries=section_field("error_analysis.rating_ranges", [BAND_SCHEMA]),
    )
    is_valid_band = "(band.rating_range IS NOT NULL AND band.samples >= 1 AND band.mae >= 0) IS TRUE"
    charts = band_arrays.select(
        "*",
        *aliased_columns(
            drawable=f"forall(entries, band -> {is_valid_band})",
            tallest="array_max(entries.mae)",
        ),
    )
    return _explode_entries(charts).selectExpr(
        "run_id",
        "population",
        "entry_no",
        "entry.*",
        f"entry.samples < {SMALL_SAMPLE_THRESHOLD} AS small_sample",
        "drawable",
        "if(drawable, if(tallest = 0, 1D, 1.35D * tallest), NULL) AS axis_top",
    )


def stored_largest_errors(parsed_runs: DataFrame) -> DataFrame:
    """Return the largest errors numbered in stored order, flagging whether each entry is complete."""
    error_arrays = explode_populations(
        parsed_runs,
        entries=section_field(
            "error_analysis.largest_absolute_errors", [LARGEST_ERROR_SCHEMA]
        ),
    )
    fields = [f"entry.{name}" for name in (GROUP, *PREDICTION_VALUES)]
    is_complete = all_of(
        [
            *(f"{field} IS NOT NULL" for field in fields),
            is_in("entry.population", POPULATIONS),
        ]
    )
    return _explode_entries(error_arrays).selectExpr(
        "run_id",
        "population",
        "entry_no",
        *fields,
        f"{is_complete} IS TRUE AS entry_ok",
    )


def comparison_panels(parsed_runs: DataFrame) -> DataFrame:
    """Compare each stored metric between the two populations and report which scores better."""
    comparison_struct = struct_of(
        **{
            name: get_typed_value(
                "evaluation", f"$.comparison.{name}", COMPARISON_SCHEMA
            )
            for name in POPULATIONS
        }
    )
    has_valid_metrics = all_of(
        f"{population}.mae >= 0 AND {population}.rmse >= 0 AND {population}.r2 IS NOT NULL AND {population}.test_samples >= 1"
        for population in POPULATIONS
    )

    def build_panel(metric: str) -> str:
        goalkeeper = f"{GOALKEEPER}.{metric}"
        outfield = f"{OUTFIELD}.{metric}"
        is_goalkeeper_better = (
            f"{goalkeeper} > {outfield}"
            if metric == "r2"
            else f"{goalkeeper} < {outfield}"
        )
        return struct_of(
            metric=literal(metric),
            **{
                f"{population}_value": f"{population}.{metric}"
                for population in POPULATIONS
            },
            **{
                f"{population}_samples": f"{population}.test_samples"
                for population in POPULATIONS
            },
            better=first_match(
                {"tie": f"{goalkeeper} = {outfield}", GOALKEEPER: is_goalkeeper_better},
                otherwise=OUTFIELD,
            ),
        )

    comparisons = parsed_runs.selectExpr(
        "run_id", f"inline(array({comparison_struct}))"
    ).filter(has_valid_metrics)
    return comparisons.selectExpr(
        "run_id", f"inline({array_of(map(build_panel, SCORES))})"
    )
