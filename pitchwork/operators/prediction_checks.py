"""Consistency checks for a run's stored predictions. Invalid and duplicate rows are included in the counts."""

from pyspark.sql import DataFrame

from pitchwork.domain import GROUP, POPULATIONS, PREDICTION_HEADER
from pitchwork.functions.numeric import exceeds_float32_tolerance
from pitchwork.functions.predictions import (
    COMPLETE_PREDICTION,
    KNOWN_POPULATION,
    RESIDUAL,
)
from pitchwork.functions.sql import (
    all_of,
    any_of,
    is_not_true,
    first_match,
    literal,
    aliased_columns,
)
from pitchwork.operators.documents import (
    DOCUMENT_STATUS,
    POPULATION_PLACEHOLDER,
    TEST_SAMPLES,
    for_population,
    explode_populations,
)

HEADER_OK = f"(prediction_header <=> {literal(PREDICTION_HEADER)})"
POPULATION_ROWS = {
    f"{population}_rows": f"count_if(population = '{population}')"
    for population in POPULATIONS
}
EXPECTED_ROWS = {
    f"{population}_expected": for_population(TEST_SAMPLES, population)
    for population in POPULATIONS
}
INVALID_VALUE_COUNTS = {
    "not_finite_rows": f"count_if(NOT {COMPLETE_PREDICTION})",
    "error_mismatch_rows": f"count_if({COMPLETE_PREDICTION} AND {exceeds_float32_tolerance('error', RESIDUAL)})",
    "absolute_mismatch_rows": f"count_if({COMPLETE_PREDICTION} AND {exceeds_float32_tolerance('absolute_error', f'abs({RESIDUAL})')})",
}
_COUNT_AGGREGATES = {
    "row_count": "count(*)",
    "unknown_rows": f"count_if({is_not_true(KNOWN_POPULATION)})",
    **POPULATION_ROWS,
    **INVALID_VALUE_COUNTS,
}


def with_prediction_counts(
    runs: DataFrame, predictions: DataFrame, how: str = "left"
) -> DataFrame:
    """Add prediction row counts and invalid row counts to each run, defaulting to zero.

    Predictions are aggregated to one row per run before the join. Unused counts are pruned and never computed.
    """
    run_counts = predictions.groupBy("run_id").agg(
        *aliased_columns(**_COUNT_AGGREGATES)
    )
    count_exprs = (f"coalesce({name}, 0) AS {name}" for name in _COUNT_AGGREGATES)
    return runs.join(run_counts, "run_id", how).selectExpr(*runs.columns, *count_exprs)


def count_invalid_values(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Check the header and count rows with non-finite values or inconsistent errors, for each run in either table.

    If the header is invalid, the columns cannot be trusted, so the invalid row counts are null.
    """
    run_counts = with_prediction_counts(
        runs.select("run_id", "prediction_header"), predictions, "full"
    )
    invalid_counts = {
        name: f"if({HEADER_OK}, {name}, NULL)" for name in INVALID_VALUE_COUNTS
    }
    return run_counts.select(
        "run_id",
        *aliased_columns(header_ok=HEADER_OK, row_count="row_count", **invalid_counts),
    )


def reconcile_row_counts(parsed_runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare prediction row counts with the document's test sample counts, per population and run in either table."""
    run_counts = with_prediction_counts(
        parsed_runs.select("run_id", *aliased_columns(**EXPECTED_ROWS)),
        predictions,
        "full",
    )
    status_conditions = {
        "no_expectation": "expected_rows IS NULL",
        "too_few": "row_count < expected_rows",
        "too_many": "row_count > expected_rows",
    }
    population_counts = explode_populations(
        run_counts,
        row_count=f"{POPULATION_PLACEHOLDER}_rows",
        expected_rows=f"{POPULATION_PLACEHOLDER}_expected",
    )
    return population_counts.select(
        "*", *aliased_columns(status=first_match(status_conditions, otherwise="ok"))
    )


def population_overlap(predictions: DataFrame) -> DataFrame:
    """Return players that have predictions in both populations within the same run."""
    labelled = predictions.filter(f"{KNOWN_POPULATION} AND {GROUP} IS NOT NULL")
    per_player = labelled.groupBy("run_id", GROUP).agg(
        *aliased_columns(**POPULATION_ROWS)
    )
    return per_player.filter(all_of(f"{count} > 0" for count in POPULATION_ROWS))


def unknown_populations(predictions: DataFrame) -> DataFrame:
    """Count rows and players per run for each population label that has no model, including null."""
    unknown_groups = predictions.filter(is_not_true(KNOWN_POPULATION)).groupBy(
        "run_id", "population"
    )
    return unknown_groups.agg(
        *aliased_columns(row_count="count(*)", players=f"count(DISTINCT {GROUP})")
    )


def validate_runs(parsed_runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each run's first failed check, or 'ok' if the explorer may show its document and predictions together."""
    run_metadata = parsed_runs.select(
        "run_id",
        *aliased_columns(
            document=DOCUMENT_STATUS, header_ok=HEADER_OK, **EXPECTED_ROWS
        ),
    )
    status_conditions = {
        "bad_document": "document != 'ok'",
        "bad_header": "NOT header_ok",
        "no_rows": "row_count = 0",
        "not_finite": "not_finite_rows > 0",
        "unknown_population": "unknown_rows > 0",
        "empty_population": any_of(
            f"{population}_rows = 0" for population in POPULATIONS
        ),
        "count_mismatch": any_of(
            f"NOT {population}_rows <=> {population}_expected"
            for population in POPULATIONS
        ),
    }
    status = aliased_columns(status=first_match(status_conditions, otherwise="ok"))
    return with_prediction_counts(run_metadata, predictions).select(
        "run_id", *status, *POPULATION_ROWS
    )
