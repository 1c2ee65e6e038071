"""Player record ingestion: load datasets, parse incoming files and upsert them into the stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchwork.domain import RECORD_KEY
from pitchwork.errors import require_columns
from pitchwork.functions.sql import all_of
from pitchwork.operators.deliveries import (
    deduplicate_records,
    inspect_files,
    get_latest_records,
    get_upsert_actions,
    upsert_records,
    parse_records,
)
from pitchwork.operators.skew import lookup_join
from pitchwork.session import run_concurrently
from pitchwork.sources.csv_tables import read_csv_table
from pitchwork.sources.run_folders import QUARANTINE_FOLDER
from pitchwork.sources.schemas import DELIVERED_PLAYERS
from pitchwork.sources.snapshots import SnapshotTable
from pitchwork.sources.tables import (
    read_parquet,
    require_replaceable,
    stage_table,
    staging,
    write_table,
)
from pitchwork.sources.text_files import is_csv_source

REJECTED_FILES_PATH = f"{QUARANTINE_FOLDER}/files"
MISSING_KEY_LINES_PATH = f"{QUARANTINE_FOLDER}/lines_without_key"
CHANGES = "changes"


@dataclass(frozen=True)
class Dataset:
    """Player records and their source path. ``identity`` lists key columns known to determine the entire row."""

    rows: DataFrame
    path: str
    identity: tuple[str, ...] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession


def load_dataset(spark: SparkSession, path: str, keyed: bool = False) -> Dataset:
    """Load player records from a Parquet table, a snapshot table, or CSV files with types inferred from all values.

    Set ``keyed`` if rows with the same record key are known to be identical; duplicates are then detected by key.
    """
    path = str(path)
    if is_csv_source(spark, path):
        df = stage_table(read_csv_table(spark, path))
    else:
        df = read_parquet(spark, SnapshotTable(spark, path).current_path() or path)
    return Dataset(
        df, path, RECORD_KEY if keyed and set(RECORD_KEY) <= set(df.columns) else None
    )


def ingest_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse incoming files, then write and return the typed ``records`` table.

    Files that cannot be parsed are skipped and listed in ``quarantine/files`` with the rejection reason.
    """
    with staging(lines.sparkSession):
        files = stage_table(inspect_files(lines))
        records, _ = run_concurrently(
            lines.sparkSession,
            lambda: write_table(
                parse_records(lines, files, DELIVERED_PLAYERS), f"{output_dir}/records"
            ),
            lambda: _write_rejected_files(files, output_dir),
        )
    return records


def merge_files(players: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Upsert incoming files into the versioned ``players`` table and return its rows with their merge actions.

    The first merge starts from the deduplicated ``players`` input; later merges start from the current snapshot.
    An incoming record always replaces the entire stored record. ``changes`` lists the keys affected by this merge.
    Rejected files and lines with an incomplete record key go to ``quarantine``. The input is never modified.
    """
    spark = lines.sparkSession
    require_columns(players, RECORD_KEY)
    for name in (REJECTED_FILES_PATH, MISSING_KEY_LINES_PATH, CHANGES):
        require_replaceable(f"{output_dir}/{name}", players, lines)
    table = SnapshotTable(spark, f"{output_dir}/players")
    existing = table.read() if table.current_path() else players
    has_key = all_of(f"{name} IS NOT NULL" for name in RECORD_KEY)

    def parse_incoming() -> tuple[DataFrame, DataFrame, DataFrame]:
        files = stage_table(inspect_files(lines))
        parsed = stage_table(parse_records(lines, files, DELIVERED_PLAYERS))
        return (
            files,
            get_latest_records(parsed.filter(has_key)),
            parsed.filter(f"NOT {has_key}"),
        )

    with staging(spark):
        (files, incoming, missing_key_rows), deduplicated = run_concurrently(
            spark,
            parse_incoming,
            lambda: deduplicate_records(existing) if existing is players else existing,
        )
        changes, *_ = run_concurrently(
            spark,
            lambda: write_table(
                get_upsert_actions(existing, incoming), f"{output_dir}/{CHANGES}"
            ),
            lambda: table.replace(upsert_records(deduplicated, incoming)),
            lambda: write_table(
                missing_key_rows, f"{output_dir}/{MISSING_KEY_LINES_PATH}"
            ),
            lambda: _write_rejected_files(files, output_dir),
        )
    return lookup_join(table.read(), changes, RECORD_KEY, "left").fillna(
        "kept", "action"
    )


def _write_rejected_files(files: DataFrame, output_dir: str) -> None:
    rejected = files.filter("reason IS NOT NULL").select(
        "file_name", "reason", "row_count"
    )
    write_table(rejected, f"{output_dir}/{REJECTED_FILES_PATH}")
