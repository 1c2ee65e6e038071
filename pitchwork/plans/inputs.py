"""Table loaders and path helpers shared by the queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchwork.jobs.ingestion import Dataset, load_dataset
from pitchwork.operators.documents import parse_runs
from pitchwork.operators.error_analysis import filter_valid_predictions
from pitchwork.session import run_concurrently, new_work_folder
from pitchwork.sources.tables import read_table, table_path


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def load_player_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the ``players`` table, in which rows with the same record key are duplicates."""
    return load_dataset(spark, table_path(data_dir, "players"), keyed=True)


def models_path(data_dir: str) -> str:
    return table_path(data_dir, "official_models")


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_predictions(read_table(spark, data_dir, "predictions"))


def load_parsed_runs(spark: SparkSession, data_dir: str, *documents: str) -> DataFrame:
    return parse_runs(read_table(spark, data_dir, "eval_runs"), *documents)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def output(spark: SparkSession, output_dir: str | None) -> str:
    return str(output_dir or new_work_folder(spark, "output"))
