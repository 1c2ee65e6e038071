"""Streaming sources and sinks."""

import math
import posixpath
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pitchwork.errors import require_columns, require_integer
from pitchwork.session import SHUFFLE_PARTITIONS
from pitchwork.sources.files import glob_paths, require_path
from pitchwork.sources.snapshots import SnapshotTable
from pitchwork.sources.tables import read_parquet

# Keeps state in RocksDB on the executors' disks instead of on their heaps.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly added Parquet files from ``folder``."""
    require_path(spark, folder)
    require_integer("files_per_batch", files_per_batch)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )


@dataclass(frozen=True)
class Destination:
    """The folder for a streaming job's output tables and the checkpoints it resumes from on restart.

    The job stops after processing all available input unless ``follow`` is set. ``settings`` are Spark settings
    for this job only; those that affect the state store are fixed on the first run.
    """

    folder: str
    follow: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, name: str, **options) -> StreamingQuery:
        """Append rows to a Parquet table exactly once. The sink's metadata log hides files from incomplete batches."""
        writer = df.writeStream.format("parquet").options(
            path=f"{self.folder}/{name}", **options
        )
        return self._start(df.sparkSession, writer, name)

    def keep_current(
        self,
        agg_df: DataFrame,
        keys: Sequence[str],
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregate into a versioned table after each micro-batch.

        The rows hold totals rather than deltas, so replaying a batch after a restart is idempotent.
        """
        table = SnapshotTable(agg_df.sparkSession, f"{self.folder}/{name}")
        writer = agg_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: table.upsert(transform(df), keys)
        )
        return self._start(agg_df.sparkSession, writer, name)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
        with _override_session_settings(spark, self.settings):
            return (
                writer if self.follow else writer.trigger(availableNow=True)
            ).start()


def state_settings(
    num_partitions: int | None = None, on_disk: bool = True
) -> dict[str, str]:
    """Build state store settings. Both options are fixed on a job's first run, so allow for data growth.

    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    settings = dict(ROCKSDB_STATE_SETTINGS) if on_disk else {}
    if num_partitions is not None:
        require_integer("partitions", num_partitions)
        settings[SHUFFLE_PARTITIONS] = str(num_partitions)
    return settings


def backfill(
    spark: SparkSession,
    path: str,
    schema: StructType,
    folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream an existing table in roughly ``num_batches`` micro-batches, regardless of its file count.

    The ``schema`` columns of each new file are first copied exactly once, in sufficiently small files, to
    ``arrivals`` in the job's ``folder``. The stream always reads from there, so the table may grow between runs.
    To stream a folder in place, use :func:`watch_folder`.
    """
    require_integer("batches", num_batches, minimum=2)
    source_df = read_parquet(spark, path)
    require_columns(source_df, schema.names)
    # Use a glob pattern so that the path can be either a single file or a folder.
    parent, name = posixpath.split(str(path).rstrip("/"))
    stream_df = spark.readStream.schema(schema).parquet(
        posixpath.join(parent, f"{{{name}}}")
    )
    wait_for(
        Destination(folder).append(
            stream_df,
            "arrivals",
            maxRecordsPerFile=math.ceil(source_df.count() / num_batches),
        )
    )
    num_files = len(glob_paths(spark, f"{folder}/arrivals/part-*"))
    return watch_folder(
        spark, f"{folder}/arrivals", schema, max(num_files // num_batches, 1)
    )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    with _QUERY_START_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails or the wait is interrupted, the others are stopped."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
