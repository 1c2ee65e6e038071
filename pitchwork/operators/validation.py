"""Data quality report and quality gate, run before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField

from pitchwork.domain import FOOT, GROUP, TARGET
from pitchwork.errors import DataError
from pitchwork.functions.players import TARGET_OUT_OF_RANGE, UNEXPECTED_FOOT
from pitchwork.functions.sql import all_matches, literal, aliased_columns
from pitchwork.operators.populations import with_population
from pitchwork.operators.profiling import (
    count_row_occurrences,
    numeric_columns,
    aggregate_per_column,
    present,
)

MAX_VALUES_IN_ERROR_MESSAGE = 50


def validation_summary(
    df: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a one-row summary of table size, duplicates, missing values, target issues and the quality gate result.

    Missing target values do not fail the gate, because those rows are excluded from training.
    """
    has_target = TARGET in df.columns
    is_numeric_target = TARGET in numeric_columns(df)
    missing_entry = "if(missing_count > 0, struct(column_name AS name, missing_count AS missing), NULL)"

    def build_count_exprs(field: StructField) -> dict[str, str]:
        out_of_range = (
            f"count_if({TARGET_OUT_OF_RANGE})"
            if is_numeric_target and field.name == TARGET
            else "0L"
        )
        return {
            "missing_count": f"count(*) - count({present(field)})",
            "row_count": "count(*)",
            "wild": out_of_range,
        }

    stats = (
        aggregate_per_column(df, build_count_exprs)
        .unionByName(
            count_row_occurrences(df, key_columns).agg(
                *aliased_columns(extra="sum(copies - 1)")
            ),
            allowMissingColumns=True,
        )
        .agg(
            *aliased_columns(
                row_count="max(row_count)",
                duplicate_rows="coalesce(max(extra), 0)",
                out_of_range_rows="max(wild)",
                gaps=f"sort_array(collect_list({missing_entry}))",
            )
        )
    )
    issues = {
        "missing_values": f"array_contains(gaps.name, '{TARGET}')",
        "not_numeric": literal(has_target and not is_numeric_target),
        "out_of_range": "out_of_range_rows > 0",
    }
    return stats.select(
        *aliased_columns(
            row_count="row_count",
            column_count=literal(len(df.columns)),
            target_exists=literal(has_target),
            duplicate_rows="duplicate_rows",
            missing_columns="gaps.name",
            missing_counts="gaps.missing",
            target_issues=all_matches(issues),
            out_of_range_rows="out_of_range_rows",
            passes_gate=f"{literal(is_numeric_target)} AND out_of_range_rows = 0",
        )
    )


def raise_if_invalid(summary: Row) -> None:
    """Raise ``DataError`` listing the target issues if a :func:`validation_summary` row fails the quality gate."""
    if not summary.passes_gate:
        issues = (
            ", ".join(summary.target_issues)
            if summary.target_exists
            else "the column is absent"
        )
        raise DataError(f"the target {TARGET} fails the gate: {issues}")


def validation_report(
    df: DataFrame, key_columns: Sequence[str] | None = None, strict: bool = False
) -> dict:
    """Return the summary and column types in result document format. If ``strict``, raise when the gate fails."""
    summary = validation_summary(df, key_columns).first()
    if strict:
        raise_if_invalid(summary)
    numeric_names = numeric_columns(df, with_booleans=True)
    return {
        "rows": summary.row_count,
        "columns": summary.column_count,
        "target_exists": summary.target_exists,
        "duplicate_rows": summary.duplicate_rows,
        "missing_values": dict(zip(summary.missing_columns, summary.missing_counts)),
        "numerical_columns": numeric_names,
        "categorical_columns": [
            name for name in df.columns if name not in numeric_names
        ],
        "target_issues": summary.target_issues,
        "out_of_range_rows": summary.out_of_range_rows,
        "passes_gate": summary.passes_gate,
    }


def find_unknown_foot_values(players: DataFrame, strict: bool = False) -> DataFrame:
    """Count foot values that have no encoding, per population. If ``strict``, raise when any are found."""
    invalid_rows = with_population(players).filter(UNEXPECTED_FOOT)
    if strict:
        unknown_values = invalid_rows.select(FOOT).distinct()
        if examples := unknown_values.orderBy(FOOT).take(MAX_VALUES_IN_ERROR_MESSAGE):
            total = unknown_values.count()
            examples_text = ", ".join(repr(row[0]) for row in examples)
            suffix = (
                f" and {total - len(examples)} more" if total > len(examples) else ""
            )
            raise DataError(
                f"{FOOT} has {total} unexpected values: {examples_text}{suffix}"
            )
    return invalid_rows.groupBy("population", FOOT).agg(
        *aliased_columns(row_count="count(*)", players=f"count(DISTINCT {GROUP})")
    )
