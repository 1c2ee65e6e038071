"""Jobs that evaluate stored models on the held-out test split."""

import time
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from pitchwork.domain import (
    DOCUMENT_VERSION,
    FEATURES,
    PREDICTION_COLUMNS,
    RECORD_KEY,
    SPLITS,
)
from pitchwork.errors import ModelError
from pitchwork.jobs.ingestion import Dataset
from pitchwork.jobs.preparation import require_model_columns, validate_and_quarantine
from pitchwork.operators.associations import RAW_FEATURES, rank_correlations
from pitchwork.operators.charts import error_histogram, rating_grid
from pitchwork.operators.documents import (
    BAND_SCHEMA,
    COMPARISON_SCHEMA,
    HISTORY_SCHEMA,
    METRICS_SCHEMA,
    SCORES,
    SERIES,
    SPLIT_SIZES_SCHEMA,
    select_fields,
)
from pitchwork.operators.error_analysis import (
    PHYSICAL_ATTRIBUTES,
    anonymous_largest_errors,
    band_errors,
    error_summary,
    largest_errors,
)
from pitchwork.operators.populations import filter_usable_records
from pitchwork.operators.scoring import with_errors
from pitchwork.operators.splitting import SplitAssignment, SplitRule, exact_split
from pitchwork.session import checkpointed, run_concurrently
from pitchwork.sources.checkpoints import model_metadata
from pitchwork.sources.files import recorded_path, write_document
from pitchwork.sources.models import StoredModel, load_histories, load_models
from pitchwork.sources.prediction_files import write_csv
from pitchwork.sources.run_folders import EVALUATION_DOCUMENT, PREDICTIONS_FOLDER
from pitchwork.sources.tables import write_table
from pitchwork.training.settings import Settings
from pitchwork.training.trainer import Epoch

BY_POPULATION = ["population"]

# Round errors to this many decimals before ranking so that floating-point noise does not break ties.
RANKING_DECIMALS = 9


def split_and_load_models(
    players: DataFrame, models_path: str, stage: str, rule: SplitRule = SplitRule()
) -> tuple[DataFrame, dict[str, StoredModel]]:
    """Reproduce the split and load the models for a stage.

    Models known to use a different split are rejected to prevent training players from leaking into the test set.
    """
    return _assign_splits_and_load_models(players, models_path, stage, rule)[1:]


def _assign_splits_and_load_models(
    players: DataFrame, models_path: str, stage: str, rule: SplitRule
) -> tuple[SplitAssignment, DataFrame, dict[str, StoredModel]]:
    require_model_columns(players)
    spark = players.sparkSession
    usable = filter_usable_records(players)
    assignment, models = run_concurrently(
        spark,
        lambda: exact_split(usable, rule),
        lambda: load_models(spark, models_path, stage),
    )
    for population, model in models.items():
        if tuple(model.state.feature_names) != FEATURES[population]:
            raise ModelError(
                f"the {population} model's features are not in the specified order"
            )
        if model.checkpoint and model.checkpoint.rule != rule:
            raise ModelError(
                f"the {population} model was trained on another split: {model.checkpoint.rule}"
            )
    return assignment, assignment.apply(usable), models


def write_test_predictions(
    players: DataFrame,
    models_path: str,
    output_dir: str,
    stage: str = "final",
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Score the test split, then write and return the ``test_predictions`` table."""
    records, models = split_and_load_models(players, models_path, stage, rule)
    predictions = with_errors(records.filter("split = 'test'"), models).select(
        *PREDICTION_COLUMNS
    )
    return write_table(predictions, f"{output_dir}/test_predictions")


def evaluate(
    dataset: Dataset,
    models_path: str,
    output_dir: str,
    stage: str = "final",
    rule: SplitRule = SplitRule(),
    project_root: str = ".",
    histories_path: str | None = None,
) -> dict:
    """Score the test rows once; write them to ``predictions`` as CSV, and write and return ``evaluation.json``.

    Nothing is refitted. Unusable rows go to ``quarantine``, and recorded paths are relative to ``project_root``.
    A checkpoint knows its training history; those of a model table can be given in the table ``histories_path``.
    """
    spark = dataset.spark
    start_time = time.perf_counter()
    predictions_path = f"{output_dir}/{PREDICTIONS_FOLDER}"

    def evaluate_populations() -> dict:
        assignment, records, models = _assign_splits_and_load_models(
            dataset.rows, models_path, stage, rule
        )
        predictions = checkpointed(
            with_errors(records.filter("split = 'test'"), models).select(
                *PREDICTION_COLUMNS
            )
        )
        histories, summaries, bands, top_errors, _ = run_concurrently(
            spark,
            lambda: (
                load_histories(spark, histories_path, models_path, stage)
                if histories_path
                else {}
            ),
            lambda: error_summary(predictions, BY_POPULATION).collect(),
            lambda: sorted(
                band_errors(predictions, BY_POPULATION).collect(),
                key=lambda row: row.band_order,
            ),
            lambda: sorted(
                largest_errors(predictions, BY_POPULATION).collect(),
                key=lambda row: row.error_rank,
            ),
            lambda: write_csv(predictions, predictions_path),
        )
        sections = {}
        for summary in sorted(summaries):
            population, model = summary.population, models[summary.population]
            row_counts = [assignment.rows[population, split] for split in SPLITS]
            sections[population] = {
                "population": population,
                "checkpoint_path": recorded_path(spark, model.path, project_root),
                "split_sizes": dict(zip(SPLIT_SIZES_SCHEMA, row_counts)),
                "metrics": _extract_metrics(summary),
                "error_analysis": {
                    "rating_ranges": [
                        select_fields(row, *BAND_SCHEMA)
                        for row in bands
                        if row.population == population
                    ],
                    "largest_absolute_errors": [
                        select_fields(row, *PREDICTION_COLUMNS)
                        for row in top_errors
                        if row.population == population
                    ],
                },
                **_get_provenance(model, histories.get(population)),
            }
        return sections

    sections, dataset_summary = run_concurrently(
        spark,
        evaluate_populations,
        lambda: validate_and_quarantine(dataset, output_dir),
    )
    document = {
        "schema_version": DOCUMENT_VERSION,
        "evaluation": {
            "dataset_path": recorded_path(spark, dataset.path, project_root),
            "dataset_rows": dataset_summary["rows"],
            "dropped_rows": dataset_summary["dropped_rows"],
            "validation": dataset_summary["validation"],
            "test_size": rule.test_share,
            "validation_size": rule.val_share,
            "split_random_state": rule.seed,
            "prediction_csv": recorded_path(spark, predictions_path, project_root),
            "runtime_seconds": time.perf_counter() - start_time,
        },
        "populations": sections,
        "comparison": {
            population: select_fields(section["metrics"], *COMPARISON_SCHEMA)
            for population, section in sections.items()
        },
    }
    write_document(spark, f"{output_dir}/{EVALUATION_DOCUMENT}", document)
    return document


def _extract_metrics(summary: Row) -> dict:
    direction_columns = [
        f"{direction}_{stat}"
        for stat in ("count", "rate")
        for direction in ("under", "over", "zero")
    ]
    columns = (*SCORES, "mean_error", *direction_columns, "samples")
    return {
        key: summary[column]
        for key, column in zip(METRICS_SCHEMA, columns, strict=True)
    }


def _get_provenance(model: StoredModel, history_row: Row | None) -> dict:
    """Return training history and metadata from the checkpoint or ``history_row``. With neither, the history is empty."""
    series = [[]] * len(SERIES)
    outcome = [None] * (len(HISTORY_SCHEMA) - len(SERIES))
    metadata = model_metadata(model)
    if model.checkpoint:
        trial = model.checkpoint.trial
        _, *series = zip(*trial.history)
        outcome = (
            trial.best.epoch,
            trial.best.val_mae,
            trial.epochs_completed,
            trial.stopped_early,
        )
        metadata["experiment_config"] = model.checkpoint.configuration
    elif history_row:
        series = [history_row[name] for name in Epoch._fields[1:]]
        outcome = (
            history_row.best_epoch,
            history_row.best_val_mae,
            history_row.epochs_completed,
            history_row.stopped_early,
        )
        setting_names = [field.name for field in fields(Settings)]
        metadata["experiment_config"] = select_fields(
            history_row, *setting_names, "device", "num_workers"
        )
    history = dict(zip(HISTORY_SCHEMA, [*map(list, series), *outcome], strict=True))
    return {"training_history": history, "checkpoint_metadata": metadata}


def analyse_errors(
    players: DataFrame,
    models_path: str,
    output_dir: str,
    stage: str = "baseline",
    rule: SplitRule = SplitRule(),
) -> dict[str, DataFrame]:
    """Analyse a stage's test errors. Score the test rows once, then write and return six tables:

    ``metrics``, ``rating_bands``, ``largest_errors`` (without identifiers), ``histograms``, ``rating_grid``, and
    ``associations``, which lists the features most strongly correlated with the absolute error first.
    """
    require_model_columns(players, *RECORD_KEY)
    records, models = split_and_load_models(players, models_path, stage, rule)
    error = F.round("error", RANKING_DECIMALS)
    observations = checkpointed(
        with_errors(records.filter("split = 'test'"), models)
        .withColumns(
            {"error": error, "absolute_error": F.abs(error), "stage": lit(stage)}
        )
        .selectExpr(
            *dict.fromkeys(
                [
                    "stage",
                    *RECORD_KEY,
                    *PREDICTION_COLUMNS,
                    *PHYSICAL_ATTRIBUTES,
                    RAW_FEATURES,
                ]
            )
        )
    )
    metrics = error_summary(observations, BY_POPULATION)

    def compute_correlations() -> DataFrame:
        population_mae = broadcast(
            metrics.selectExpr("population", "mae AS population_mae")
        )
        correlations = rank_correlations(observations, BY_POPULATION).join(
            population_mae, "population"
        )
        strength_desc = F.abs("absolute_error_spearman").desc()
        return correlations.repartition("population").sortWithinPartitions(
            "population", strength_desc, "feature"
        )

    report_builders = {
        "associations": compute_correlations,
        "metrics": lambda: metrics,
        "rating_bands": lambda: band_errors(observations, BY_POPULATION),
        "largest_errors": lambda: anonymous_largest_errors(observations, BY_POPULATION),
        "histograms": lambda: error_histogram(observations, chart="stage"),
        "rating_grid": lambda: rating_grid(observations, chart="stage"),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            report_builders,
            run_concurrently(
                players.sparkSession,
                *(partial(write_report, name) for name in report_builders),
            ),
        )
    )
