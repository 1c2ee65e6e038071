"""Run all consistency checks and collect the violations. A run must have none before it is released."""

from functools import reduce

from pyspark.sql import DataFrame

from pitchwork.domain import POPULATIONS
from pitchwork.functions.sql import array_of, literal, aliased_columns, struct_of
from pitchwork.operators import document_checks
from pitchwork.operators.document_checks import BOTH_READABLE, EXACT_TOLERANCE
from pitchwork.operators.documents import parse_runs
from pitchwork.operators.prediction_checks import (
    EXPECTED_ROWS,
    HEADER_OK,
    INVALID_VALUE_COUNTS,
    population_overlap,
    with_prediction_counts,
)
from pitchwork.session import checkpointed

CHECK_AREAS = ("path", "history", "metric", "reference", "feature", "prediction")


def _format_message(template: str, *values: str) -> str:
    return f"format_string({literal(template)}, {', '.join(f'string({value})' for value in values)})"


def _to_problem_rows(
    violations: DataFrame, area: str, rule: str, detail: str
) -> DataFrame:
    return violations.select(
        "run_id", *aliased_columns(area=literal(area), rule=rule, detail=detail)
    )


def find_problems(
    runs: DataFrame,
    predictions: DataFrame,
    reference_runs: DataFrame | None = None,
    tolerance: float = EXACT_TOLERANCE,
) -> DataFrame:
    """Return one row per violation, with ``run_id``, ``area``, ``rule`` and ``detail``.

    Documents are parsed once for all rules. A run with an unparseable document reports only that violation.
    ``reference_runs`` may supply extra training records (``run_id``, ``training_json``) that runs refer to but that
    are not validated themselves. A run reproduces its reference run if their results agree within ``tolerance``.
    """
    with_raw_json_df = parse_runs(runs, "evaluation", "training")
    parsed_df = checkpointed(with_raw_json_df.drop("evaluation_json", "training_json"))
    readable_df = parsed_df.filter(BOTH_READABLE)
    unreadable_df = parsed_df.filter(f"NOT {BOTH_READABLE}")
    # An unreadable run skips the reproducibility check, but its training record can still be another run's reference.
    training_df = parsed_df.selectExpr(
        "run_id",
        "training",
        f"if({BOTH_READABLE}, reference_run_id, NULL) reference_run_id",
    )
    if reference_runs is not None:
        training_df = training_df.unionByName(
            parse_runs(reference_runs, "training"), allowMissingColumns=True
        )
    problem_dfs = [
        _to_problem_rows(
            unreadable_df,
            "document",
            "'unreadable'",
            "'a document is not a JSON object'",
        ),
        _to_problem_rows(
            document_checks.absolute_paths(with_raw_json_df.filter(BOTH_READABLE)),
            "path",
            "'absolute_path'",
            _format_message(
                "the %s document has an absolute path at %s", "document", "location"
            ),
        ),
        _to_problem_rows(
            document_checks.history_violations(readable_df),
            "history",
            "rule",
            _format_message(
                "the %s training history is inconsistent in %s", "population", "rule"
            ),
        ),
        _to_problem_rows(
            document_checks.metric_violations(readable_df),
            "metric",
            "'recorded_metric'",
            _format_message(
                "%s test %s is %s but was recorded as %s",
                "population",
                "metric",
                "evaluated",
                "recorded",
            ),
        ),
        _to_problem_rows(
            document_checks.reproduction_violations(training_df, tolerance),
            "reference",
            "'not_reproduced'",
            _format_message(
                "%s %s changed from %s to %s",
                "population",
                "measure",
                "reference_value",
                "new_value",
            ),
        ),
        _to_problem_rows(
            document_checks.feature_violations(readable_df),
            "feature",
            "rule",
            _format_message(
                "the %s model's %s stored features are not the specified ones",
                "population",
                "stored_count",
            ),
        ),
        _to_problem_rows(
            _prediction_violations(readable_df, predictions),
            "prediction",
            "rule",
            "detail",
        ),
    ]
    return reduce(lambda left, right: left.union(right), problem_dfs)


def _prediction_violations(readable_df: DataFrame, predictions: DataFrame) -> DataFrame:
    expected_df = readable_df.select(
        "run_id", "prediction_header", *aliased_columns(**EXPECTED_ROWS)
    )
    overlaps_df = (
        population_overlap(predictions)
        .groupBy("run_id")
        .agg(*aliased_columns(shared_players="count(*)"))
    )
    rules = {
        name.removesuffix("_rows"): (f"{name} > 0", _format_message("%s rows", name))
        for name in INVALID_VALUE_COUNTS
    }
    for population in POPULATIONS:
        actual = f"{population}_rows"
        expected = f"{population}_expected"
        rules[f"{population}_count"] = (
            f"NOT {actual} <=> {expected}",
            _format_message("%s rows, not %s", actual, expected),
        )
    rules["population_overlap"] = (
        "shared_players > 0",
        _format_message("%s players in both populations", "shared_players"),
    )
    rules["unknown_population"] = (
        "unknown_rows > 0",
        _format_message("%s rows", "unknown_rows"),
    )

    checks = [
        struct_of(
            rule="'header'",
            broken=f"NOT {HEADER_OK}",
            detail=_format_message("the header is %s", "prediction_header"),
        ),
        *(
            struct_of(
                rule=literal(rule),
                broken=f"{HEADER_OK} AND {is_violated}",
                detail=detail,
            )
            for rule, (is_violated, detail) in rules.items()
        ),
    ]
    counts_df = with_prediction_counts(expected_df, predictions).join(
        overlaps_df, "run_id", "left"
    )
    return counts_df.selectExpr("run_id", f"inline({array_of(checks)})").filter(
        "broken"
    )


def summarise_problems(runs: DataFrame, problems: DataFrame) -> DataFrame:
    """Return each run's problem count per area, with ``readable`` and ``consistent`` (no problems) flags."""
    is_readable = "count_if(area = 'document') = 0"
    count_exprs = {
        f"{area}_problems": f"if({is_readable}, count_if(area = '{area}'), NULL)"
        for area in CHECK_AREAS
    }
    combined_df = problems.select("run_id", "area").unionByName(
        runs.select("run_id"), allowMissingColumns=True
    )
    return combined_df.groupBy("run_id").agg(
        *aliased_columns(
            readable=is_readable, **count_exprs, consistent="count(area) = 0"
        )
    )
