"""Jobs that validate, register and export the stored documents and predictions of past runs."""

from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchwork.errors import DataError
from pitchwork.functions.predictions import PREDICTION_REJECT_REASON
from pitchwork.operators.document_checks import EXACT_TOLERANCE
from pitchwork.operators.documents import parse_runs
from pitchwork.operators.error_analysis import filter_valid_predictions
from pitchwork.operators.filters import REQUEST_REJECTION_REASON, matching_predictions
from pitchwork.operators.populations import get_invalid_rows
from pitchwork.operators.prediction_checks import validate_runs
from pitchwork.operators.release_checks import find_problems, summarise_problems
from pitchwork.operators.skew import lookup_join, spread
from pitchwork.session import run_concurrently
from pitchwork.sources.prediction_files import (
    MULTI_RUN_SCHEMA,
    read_predictions,
    write_csv,
)
from pitchwork.sources.run_folders import (
    PREDICTIONS_FOLDER,
    QUARANTINE_FOLDER,
    RunFiles,
    read_documents,
    read_run_folders,
)
from pitchwork.sources.tables import (
    read_table,
    require_replaceable,
    staging,
    table_path,
    write_table,
)


class RunCheckResult(NamedTuple):
    """One summary row per run, and one problem row per violation."""

    summary: DataFrame
    problems: DataFrame


def check_runs(
    runs: DataFrame,
    predictions: DataFrame,
    output_dir: str,
    reference_runs: DataFrame | None = None,
    tolerance: float = EXACT_TOLERANCE,
) -> RunCheckResult:
    """Run the release checks and write the ``problems`` table. Requires neither models nor player records."""
    with staging(runs.sparkSession):
        violations = find_problems(runs, predictions, reference_runs, tolerance)
        problems = write_table(violations.hint("rebalance"), f"{output_dir}/problems")
    return RunCheckResult(summarise_problems(runs, problems), problems)


def check_run_folders(
    spark: SparkSession,
    folders: str,
    output_dir: str,
    reproduces: str | None = None,
    tolerance: float = EXACT_TOLERANCE,
    file_names: RunFiles = RunFiles(),
) -> RunCheckResult:
    """Run the release checks on run folders, optionally against the training record in the ``reproduces`` folder."""
    runs, predictions = read_run_folders(spark, folders, file_names)
    if reproduces is None:
        return check_runs(runs, predictions, output_dir)
    reference_runs = read_documents(
        spark, reproduces, file_names.training, "training_json"
    )
    reference_rows = (
        parse_runs(reference_runs, "training")
        .filter("training IS NOT NULL")
        .select("run_id")
        .take(2)
    )
    if len(reference_rows) != 1:
        raise DataError(
            f"{reproduces} must hold exactly one readable {file_names.training}"
        )
    runs_with_reference = runs.withColumn(
        "reference_run_id", lit(reference_rows[0].run_id)
    )
    return check_runs(
        runs_with_reference, predictions, output_dir, reference_runs, tolerance
    )


class ExplorerData:
    """Data exposed to the explorer: the ``status`` of every run, and the documents and predictions of valid runs."""

    def __init__(self, runs: DataFrame, predictions: DataFrame):
        self._parsed = parse_runs(runs, "evaluation")
        self._predictions = predictions
        self.status = validate_runs(self._parsed, predictions)
        self._sound = self.status.filter("status = 'ok'").select("run_id")

    @classmethod
    def from_folders(cls, spark: SparkSession, folders: str) -> "ExplorerData":
        return cls(*read_run_folders(spark, folders))

    def documents(self) -> DataFrame:
        """Return the valid runs, parsed into the format expected by :mod:`pitchwork.operators.documents`."""
        return self._parsed.select("run_id", "evaluation").join(
            self._sound, "run_id", "left_semi"
        )

    def predictions(self) -> DataFrame:
        return lookup_join(self._predictions, self._sound, ["run_id"], "left_semi")


def register_release(
    spark: SparkSession, release_dir: str, run_id: int, tables_dir: str, output_dir: str
) -> None:
    """Copy ``eval_runs`` and ``predictions`` from ``tables_dir`` to ``output_dir``, adding the release as a run.

    Existing rows with this ``run_id`` are replaced, so reruns do not create duplicates. A release whose document and
    predictions are inconsistent is rejected. Neither the release nor the source tables are modified.
    """
    run, predictions = read_run_folders(spark, release_dir)
    statuses = [row.status for row in ExplorerData(run, predictions).status.take(2)]
    if statuses != ["ok"]:
        raise DataError(
            f"{release_dir} is not one sound release: {', '.join(statuses)}"
        )
    now = lit(datetime.now(timezone.utc))
    updates = {
        "eval_runs": run.withColumn("started_at", now),
        "predictions": predictions.withColumn("scored_at", now),
    }
    source_tables = {name: read_table(spark, tables_dir, name) for name in updates}
    for name in updates:
        require_replaceable(
            table_path(output_dir, name), *source_tables.values(), *updates.values()
        )

    def upsert_run(name: str) -> None:
        incoming = updates[name].withColumn("run_id", lit(run_id))
        existing = source_tables[name]
        aligned_columns = [
            (incoming[column] if column in incoming.columns else lit(None)).cast(dtype)
            for column, dtype in existing.dtypes
        ]
        write_table(
            existing.filter(~existing.run_id.eqNullSafe(run_id)).union(
                incoming.select(aligned_columns)
            ),
            table_path(output_dir, name),
        )

    run_concurrently(spark, *(partial(upsert_run, name) for name in updates))


def export_matches(
    requests: DataFrame,
    predictions: DataFrame,
    output_dir: str,
    folder_per_request: bool = False,
) -> DataFrame:
    """Write and return predictions matching each filter request, as CSV in ``matches``, sorted by request and ``row_no``.

    Invalid requests are listed with the reason in ``refused_requests``. ``folder_per_request`` partitions the output
    by request, which suits a few downloads but produces many small files when there are many requests.
    """
    spark = requests.sparkSession

    def write_matches() -> DataFrame:
        with staging(spark):
            matches = matching_predictions(
                requests, filter_valid_predictions(predictions)
            )
            sorted_matches = matches.sortWithinPartitions("request_id", "row_no")
            write_csv(
                sorted_matches,
                f"{output_dir}/matches",
                *(["request_id"] if folder_per_request else []),
            )
        return spark.read.csv(
            f"{output_dir}/matches", matches.schema, header=True
        ).select(*matches.columns)

    def write_rejected_requests() -> None:
        write_table(
            get_invalid_rows(requests, REQUEST_REJECTION_REASON),
            f"{output_dir}/refused_requests",
        )

    return run_concurrently(spark, write_matches, write_rejected_requests)[0]


def publish(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write valid predictions as CSV and invalid ones to ``quarantine``; return the CSV as read back."""
    spark = predictions.sparkSession
    path = f"{output_dir}/{PREDICTIONS_FOLDER}"
    valid = spread(
        filter_valid_predictions(predictions).select(*MULTI_RUN_SCHEMA.names)
    )
    invalid = get_invalid_rows(predictions, PREDICTION_REJECT_REASON)
    run_concurrently(
        spark,
        lambda: write_csv(valid, path),
        lambda: write_table(invalid, f"{output_dir}/{QUARANTINE_FOLDER}"),
    )
    return read_predictions(spark, path, MULTI_RUN_SCHEMA)
