"""Queries on incoming CSV files, stored as raw lines in the ``player_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from pitchwork.domain import FOOT, FRACTIONAL_FEATURE, RECORD_KEY, TARGET
from pitchwork.jobs import ingestion
from pitchwork.operators import deliveries
from pitchwork.plans import inputs
from pitchwork.sources.tables import read_table


def ingest_player_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files into a typed player table, rejecting unparsable files, and return its main columns."""
    records = ingestion.ingest_files(
        read_table(spark, data_dir, "player_lines"), inputs.output(spark, output_dir)
    )
    output_columns = (
        "long_name",
        "club_name",
        "player_positions",
        FOOT,
        TARGET,
        FRACTIONAL_FEATURE,
        "population",
    )
    return records.select("file_name", "line_no", *RECORD_KEY, *output_columns)


def gate_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming file for use in training and report the first failed check."""
    return deliveries.validate_files(read_table(spark, data_dir, "player_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column from all its values and count missing values."""
    lines = read_table(spark, data_dir, "player_lines")
    return deliveries.infer_column_types(lines, deliveries.inspect_files(lines))


def merge_player_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming corrections and new editions into the player table and return each record's merge action."""
    existing_players, lines = inputs.tables(spark, data_dir, "players", "player_lines")
    merged = ingestion.merge_files(
        existing_players, lines, inputs.output(spark, output_dir)
    )
    return merged.select(
        *RECORD_KEY, "action", TARGET, "player_positions", FOOT, "source_file"
    )
