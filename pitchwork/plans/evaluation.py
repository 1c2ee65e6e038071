"""Queries that apply the stored ``official_models`` to the ``players`` table."""

from pyspark.sql import DataFrame, SparkSession

from pitchwork.domain import POPULATIONS, SPLITS
from pitchwork.functions.sql import literal
from pitchwork.jobs import evaluation, inference, run_archive
from pitchwork.operators import documents, error_analysis, importance, scoring
from pitchwork.plans import inputs
from pitchwork.session import run_concurrently
from pitchwork.sources.files import exists
from pitchwork.sources.models import load_models
from pitchwork.sources.run_folders import EVALUATION_DOCUMENT, read_documents
from pitchwork.sources.tables import create_local_table, table_path

_EVALUATION_SCHEMA = """
    population string, train_rows bigint, val_rows bigint, test_rows bigint, mae double, rmse double, r2 double,
    mean_error double, under_count bigint, over_count bigint, zero_count bigint
"""


def _build_evaluation_args(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, str, str]:
    return (
        inputs.players(spark, data_dir),
        inputs.models_path(data_dir),
        inputs.output(spark, output_dir),
    )


def evaluate_final_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the held-out rows with the final models, store predictions and document, and return the metrics."""
    dataset = inputs.load_player_dataset(spark, data_dir)
    document = evaluation.evaluate(
        dataset, inputs.models_path(data_dir), inputs.output(spark, output_dir)
    )
    rows = [
        {
            "population": population,
            **{
                f"{split}_rows": size
                for split, size in zip(SPLITS, section["split_sizes"].values())
            },
            **section["metrics"],
            "under_count": section["metrics"]["underprediction_count"],
            "over_count": section["metrics"]["overprediction_count"],
            "zero_count": section["metrics"]["zero_error_count"],
        }
        for population, section in document["populations"].items()
    ]
    return create_local_table(spark, rows, _EVALUATION_SCHEMA)


def _write_release(
    spark: SparkSession, data_dir: str, folder: str, models_dir: str | None = None
) -> None:
    histories_path = table_path(data_dir, "official_histories")
    histories_path = (
        histories_path if models_dir is None and exists(spark, histories_path) else None
    )
    dataset = inputs.load_player_dataset(spark, data_dir)
    models_path = models_dir or inputs.models_path(data_dir)
    evaluation.evaluate(dataset, models_path, folder, histories_path=histories_path)


def write_evaluation_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write the evaluation document for the final models or checkpoints and return its explorer overview."""
    folder = inputs.output(spark, output_dir)
    _write_release(spark, data_dir, folder, models_dir)
    parsed_runs = documents.parse_runs(
        read_documents(spark, folder, EVALUATION_DOCUMENT), "evaluation"
    )
    return documents.run_overview(parsed_runs).drop("run_id")


def register_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: int = 0
) -> DataFrame:
    """Evaluate a release, add it to copies of the run tables, and return each run's stored and recomputed metrics."""
    folder = inputs.output(spark, output_dir)
    release_dir = f"{folder}/release"
    tables_dir = f"{folder}/tables"
    _write_release(spark, data_dir, release_dir)
    run_archive.register_release(spark, release_dir, run_id, data_dir, tables_dir)

    parsed_runs = inputs.load_parsed_runs(spark, tables_dir, "evaluation")
    join_keys = list(error_analysis.RUN_POPULATION_KEYS)
    run_status = run_archive.ExplorerData(
        *inputs.tables(spark, tables_dir, "eval_runs", "predictions")
    ).status
    stored_metrics = documents.run_overview(parsed_runs).selectExpr(
        *join_keys, "test_samples AS stored_samples", "mae AS stored_mae"
    )
    recomputed_metrics = error_analysis.regression_metrics(
        inputs.valid(spark, tables_dir)
    ).select(*join_keys, "samples", "mae")
    run_populations = run_status.selectExpr(
        "run_id", f"explode({literal(POPULATIONS)}) AS population", "status"
    )
    return (
        run_populations.join(stored_metrics.distinct(), join_keys, "left")
        .join(recomputed_metrics, join_keys, "left")
        .fillna(0, "samples")
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final models' feature importance as the increase in validation error when a feature is permuted."""
    records, models = evaluation.split_and_load_models(
        inputs.players(spark, data_dir), inputs.models_path(data_dir), "final"
    )
    return importance.permutation_importance(records.filter("split = 'val'"), models)


def analyze_baseline_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline models' test error report and return the feature-error correlations."""
    return evaluation.analyse_errors(
        *_build_evaluation_args(spark, data_dir, output_dir)
    )["associations"]


def build_test_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final models' prediction for each test row, with its signed and absolute error."""
    return evaluation.write_test_predictions(
        *_build_evaluation_args(spark, data_dir, output_dir)
    )


def compare_official_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and final models on the validation set, without using the test set."""
    models_path = inputs.models_path(data_dir)
    (records, final_models), baseline_models = run_concurrently(
        spark,
        lambda: evaluation.split_and_load_models(
            inputs.players(spark, data_dir), models_path, "final"
        ),
        lambda: load_models(spark, models_path, "baseline"),
    )
    return scoring.compare_stages(
        records, {"baseline": baseline_models, "final": final_models}
    )


def apply_stored_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, encode and scale every record with the final models' stored preprocessing state, without refitting."""
    return inference.transform(*_build_evaluation_args(spark, data_dir, output_dir))


def score_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rating of every record with its population's final model."""
    return inference.score(*_build_evaluation_args(spark, data_dir, output_dir))
