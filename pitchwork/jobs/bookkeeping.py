"""Jobs that persist tuning trial records and checkpoint metadata."""

from pyspark.sql import DataFrame

from pitchwork.operators.checkpoint_saves import validate_checkpoints
from pitchwork.operators.trial_logs import build_run_records
from pitchwork.sources.snapshots import SnapshotTable
from pitchwork.sources.tables import overwrite_writer, write_table


def store_run_records(
    trials: DataFrame, epoch_logs: DataFrame, batch_logs: DataFrame, output_dir: str
) -> DataFrame:
    """Write one nested JSON line per trial to ``run_records`` and return the records as read back."""
    records = build_run_records(trials, epoch_logs, batch_logs)
    path = f"{output_dir}/run_records"
    overwrite_writer(records, path).json(path, ignoreNullFields=False)
    return trials.sparkSession.read.json(path, schema=records.schema, mode="FAILFAST")


def vet_checkpoints(saves: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``checkpoint_verdicts``: the validation result and missing fields of each distinct save."""
    results = (
        validate_checkpoints(saves)
        .select("save_id", "run_id", "verdict", "missing_fields")
        .distinct()
    )
    return write_table(results, f"{output_dir}/checkpoint_verdicts")


def register_saves(saves: DataFrame, output_dir: str) -> SnapshotTable:
    """Upsert a batch of checkpoint saves into the versioned ``registry`` table, keeping the latest per run and path.

    Saves are ordered only by timestamp and ID, so late, duplicate and out-of-order batches produce the same table.
    """
    registry = SnapshotTable(saves.sparkSession, f"{output_dir}/registry")
    keys = ["run_id", "checkpoint_path"]
    entries = saves.select(
        *keys,
        "save_id",
        "best_epoch",
        "best_val_mae",
        "metadata.population",
        "saved_at",
    )
    registry.upsert(entries, keys, newest=["saved_at", "save_id"])
    return registry
