"""Queries that check the documents in ``eval_runs`` against each other and against the stored ``predictions``."""

from pyspark.sql import DataFrame, SparkSession

from pitchwork.jobs import run_archive
from pitchwork.operators import document_checks, prediction_checks, release_checks
from pitchwork.operators.documents import DOCUMENT_STATUS
from pitchwork.plans import inputs
from pitchwork.sources.tables import read_table


def _load_runs_and_predictions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return inputs.tables(spark, data_dir, "eval_runs", "predictions")


def validate_run_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all release checks to every run, store the violations, and return their counts per run."""
    return run_archive.check_runs(
        *_load_runs_and_predictions(spark, data_dir), inputs.output(spark, output_dir)
    ).summary


def list_run_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every release check violation with its rule and a readable description for troubleshooting."""
    return release_checks.find_problems(*_load_runs_and_predictions(spark, data_dir))


def load_evaluation_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check each run's document and predictions, and report which runs the explorer can display."""
    return run_archive.ExplorerData(*_load_runs_and_predictions(spark, data_dir)).status


def validate_evaluation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each evaluation document's version and required sections."""
    return inputs.load_parsed_runs(spark, data_dir, "evaluation").selectExpr(
        "run_id", f"{DOCUMENT_STATUS} AS status"
    )


def find_absolute_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine-specific paths anywhere in the stored documents, with their JSON location."""
    return document_checks.absolute_paths(
        inputs.load_parsed_runs(spark, data_dir, "evaluation", "training")
    )


def check_training_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored training history is internally consistent and matches the training record."""
    return document_checks.history_violations(
        inputs.load_parsed_runs(spark, data_dir, "evaluation", "training")
    )


def check_recorded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evaluated test metrics that differ from those recorded at training time."""
    return document_checks.metric_violations(
        inputs.load_parsed_runs(spark, data_dir, "evaluation", "training")
    )


def check_reference_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that differ between a regenerated run and its reference run."""
    return document_checks.reproduction_violations(
        inputs.load_parsed_runs(spark, data_dir, "training")
    )


def check_feature_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evaluated models whose feature list or feature count does not match the specification."""
    return document_checks.feature_violations(
        inputs.load_parsed_runs(spark, data_dir, "evaluation")
    )


def check_prediction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's prediction file for a valid header, finite values and correctly computed errors."""
    return prediction_checks.count_invalid_values(
        *_load_runs_and_predictions(spark, data_dir)
    )


def check_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile prediction row counts with the test sample counts reported in the documents."""
    parsed_runs = inputs.load_parsed_runs(spark, data_dir, "evaluation")
    return prediction_checks.reconcile_row_counts(
        parsed_runs, read_table(spark, data_dir, "predictions")
    )


def check_population_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who appear in both populations of one run's predictions."""
    return prediction_checks.population_overlap(
        read_table(spark, data_dir, "predictions")
    )


def check_unknown_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the population labels in stored predictions that have no corresponding model."""
    return prediction_checks.unknown_populations(
        read_table(spark, data_dir, "predictions")
    )
