"""The layout of a run's output folder, and readers that load one or more run folders as DataFrames."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pitchwork.functions.sql import literal, aliased_columns
from pitchwork.sources.files import exists, require_path
from pitchwork.sources.prediction_files import SINGLE_RUN_SCHEMA
from pitchwork.sources.text_files import plain_path_expr

TRAINING_RECORD = "training.json"
BASELINE_RECORD = "baseline_training.json"
EVALUATION_DOCUMENT = "evaluation.json"
PREDICTIONS_FOLDER = "predictions"
QUARANTINE_FOLDER = "quarantine"
MODELS_FOLDER = "models"


class RunFiles(NamedTuple):
    """Paths of a run's files, relative to its folder."""

    evaluation: str = EVALUATION_DOCUMENT
    training: str = TRAINING_RECORD
    predictions: str = PREDICTIONS_FOLDER


def _parent_folder_expr(name: str) -> str:
    """Return a SQL expression for the parent folder of ``name``, which is either the input file or its directory."""
    pattern = rf"^(.*?)/\Q{name}\E(?:/[^/]*)?$"
    return (
        f"regexp_extract({plain_path_expr('_metadata.file_path')}, {literal(pattern)})"
    )


def read_documents(
    spark: SparkSession, folder_glob: str, name: str, column: str | None = None
) -> DataFrame:
    """Read the file ``name`` in each folder as one row: ``run_id`` and a text column such as ``training_json``."""
    require_path(spark, f"{folder_glob}/{name}")
    text_df = spark.read.text(f"{folder_glob}/{name}", wholetext=True)
    return text_df.select(
        *aliased_columns(
            run_id=_parent_folder_expr(name),
            **{column or name.replace(".", "_"): "value"},
        )
    )


def read_run_folders(
    spark: SparkSession, folder_glob: str, run_files: RunFiles = RunFiles()
) -> tuple[DataFrame, DataFrame]:
    """Read runs and predictions from a folder or glob, using each folder's path as its ``run_id``.

    Only the files in ``run_files`` are opened; paths stored inside the documents are never followed. Contents are
    not validated here, so downstream checks can report an invalid run without failing the others.
    """
    runs_df = read_documents(
        spark, folder_glob, run_files.evaluation, "evaluation_json"
    )
    if exists(spark, f"{folder_glob}/{run_files.training}"):
        runs_df = runs_df.join(
            read_documents(spark, folder_glob, run_files.training, "training_json"),
            "run_id",
            "full",
        )
    else:
        runs_df = runs_df.selectExpr("*", "string(NULL) AS training_json")

    predictions_path = f"{folder_glob}/{run_files.predictions}"
    require_path(spark, predictions_path)
    run_id_cols = aliased_columns(run_id=_parent_folder_expr(run_files.predictions))
    headers_df = (
        spark.read.text(predictions_path)
        .filter("_metadata.file_block_start = 0")
        .select(
            *run_id_cols,
            "_metadata.file_name",
            "value",
            *aliased_columns(serial="monotonically_increasing_id()"),
        )
        .groupBy("run_id", "file_name")
        .agg(*aliased_columns(header="min_by(value, serial)"))
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                prediction_header="if(min(header) = max(header), min(header), NULL)"
            )
        )
    )
    predictions_df = spark.read.csv(
        predictions_path, schema=SINGLE_RUN_SCHEMA, header=True
    ).select(*run_id_cols, "*")
    return (
        runs_df.join(headers_df, "run_id", "full").selectExpr(
            "*", "string(NULL) AS reference_run_id"
        ),
        predictions_df,
    )
