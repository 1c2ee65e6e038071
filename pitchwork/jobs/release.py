"""Release workflow: back up, retrain from scratch, evaluate the saved models, and check the results for consistency."""

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pitchwork.functions.numeric import is_close
from pitchwork.jobs.evaluation import evaluate
from pitchwork.jobs.ingestion import Dataset
from pitchwork.jobs.run_archive import check_run_folders
from pitchwork.jobs.training import train_models
from pitchwork.operators.document_checks import EXACT_TOLERANCE, RECOMPUTED_TOLERANCE
from pitchwork.operators.documents import SCORES
from pitchwork.sources.checkpoints import checkpoint_path
from pitchwork.sources.files import VersionedFolder, read_text, write_text
from pitchwork.sources.run_folders import MODELS_FOLDER, TRAINING_RECORD
from pitchwork.sources.tables import create_local_table
from pitchwork.training.settings import Settings

log = logging.getLogger(__name__)


class Release(NamedTuple):
    """The reference, retrained and independently evaluated value of each metric, plus any validation problems."""

    comparison: DataFrame
    problems: DataFrame


def back_up(spark: SparkSession, release_dir: str, settings: Sequence[Settings]) -> str:
    """Copy the current checkpoints and training record to a new folder under ``backups``, and return its path."""
    record = read_text(spark, f"{release_dir}/{TRAINING_RECORD}")
    backup_dir = VersionedFolder(spark, f"{release_dir}/backups").next_path()
    for config in settings:
        source, destination = (
            checkpoint_path(f"{folder}/{MODELS_FOLDER}", config.experiment_name)
            for folder in (release_dir, backup_dir)
        )
        for latest_path in VersionedFolder(spark, source).newest_first()[:1]:
            VersionedFolder(spark, destination).add_text(read_text(spark, latest_path))
    write_text(spark, f"{backup_dir}/{TRAINING_RECORD}", record)
    return backup_dir


def train_release(
    dataset: Dataset, settings: Sequence[Settings], release_dir: str
) -> dict:
    """Train models, writing the training record to ``release_dir`` and checkpoints to its ``models`` subfolder."""
    return train_models(
        dataset,
        settings,
        f"{release_dir}/{MODELS_FOLDER}",
        release_dir,
        project_root=release_dir,
    )


def regenerate(
    dataset: Dataset, settings: Sequence[Settings], release_dir: str
) -> Release:
    """Rebuild every artifact of an existing release and compare the results with its backup."""
    spark = dataset.spark
    backup_dir = back_up(spark, release_dir, settings)
    reference_record = json.loads(read_text(spark, f"{backup_dir}/{TRAINING_RECORD}"))
    new_record = train_release(dataset, settings, release_dir)
    document = evaluate(
        dataset, f"{release_dir}/{MODELS_FOLDER}", release_dir, project_root=release_dir
    )
    problems = check_run_folders(
        spark, release_dir, release_dir, reproduces=backup_dir
    ).problems
    for problem in problems.toLocalIterator():
        log.warning(
            "release problem: %s, %s: %s", problem.area, problem.rule, problem.detail
        )

    rows = [
        {
            "population": population,
            "measure": metric,
            "reference_value": _extract_metrics(reference_record[population])[metric],
            "new_value": value,
            "evaluated_value": section["metrics"].get(metric.removeprefix("test_")),
        }
        for population, section in document["populations"].items()
        for metric, value in _extract_metrics(new_record[population]).items()
    ]
    schema = "population string, measure string, reference_value double, new_value double, evaluated_value double"
    matches_evaluation = f"evaluated_value IS NULL OR {is_close('evaluated_value', 'new_value', RECOMPUTED_TOLERANCE)}"
    reproduced_expr = f"{is_close('reference_value', 'new_value', EXACT_TOLERANCE)} AND ({matches_evaluation}) AS reproduced"
    return Release(
        create_local_table(spark, rows, schema).selectExpr("*", reproduced_expr),
        problems,
    )


def _extract_metrics(entry: dict) -> dict[str, float]:
    test_metrics = {f"test_{score}": entry["test"][score] for score in SCORES}
    return {
        **test_metrics,
        "best_epoch": entry["best_epoch"],
        "best_validation_mae": entry["best_validation_mae"],
    }
