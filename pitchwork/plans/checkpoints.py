"""Queries on ``checkpoint_saves``, the log of checkpoints written during training."""

from pyspark.sql import DataFrame, SparkSession

from pitchwork.jobs import bookkeeping
from pitchwork.operators import checkpoint_saves
from pitchwork.plans import inputs
from pitchwork.sources.tables import read_table


def validate_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each checkpoint's metadata and shapes before it is loaded. The stored output lists missing fields."""
    saves = read_table(spark, data_dir, "checkpoint_saves")
    return bookkeeping.vet_checkpoints(saves, inputs.output(spark, output_dir)).drop(
        "missing_fields"
    )


def upsert_checkpoint_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the registry of the latest checkpoint per run and path by upserting the full log in two batches."""
    saves = read_table(spark, data_dir, "checkpoint_saves")
    output_path = inputs.output(spark, output_dir)
    bookkeeping.register_saves(saves.filter("xxhash64(save_id) < 0"), output_path)
    registry = bookkeeping.register_saves(
        saves.filter("xxhash64(save_id) >= 0"), output_path
    )
    return registry.read().drop("saved_at")


def portable_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert checkpoint paths to relative paths so they do not expose machine-specific directories."""
    return checkpoint_saves.relativize_paths(
        read_table(spark, data_dir, "checkpoint_saves")
    )
