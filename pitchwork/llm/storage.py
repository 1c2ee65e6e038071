"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import itertools
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pitchwork.session import new_work_folder
from pitchwork.sources.files import temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

WRITE_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the next operator then requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_LOCK = threading.Lock()
_ACTIVE_WRITES: dict[SparkSession, list[dict[str, str]]] = {}


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are retained so the caller can use the result later."""
    return _write(df, new_work_folder(df.sparkSession, "stored"), **options)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    step_counter = itertools.count()
    with temporary_folder(spark) as temp_dir:
        yield lambda df: _write(df, f"{temp_dir}/step-{next(step_counter)}")


def _write(df: DataFrame, path: str, **options: str) -> DataFrame:
    with _apply_write_settings(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _apply_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``WRITE_SETTINGS``, restoring the original values when the session's last concurrent write finishes."""
    with _LOCK:
        active_writes = _ACTIVE_WRITES.setdefault(spark, [])
        active_writes.append(
            active_writes[0]
            if active_writes
            else {name: spark.conf.get(name) for name in WRITE_SETTINGS}
        )
        for name, value in WRITE_SETTINGS.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _LOCK:
            original_settings = active_writes.pop()
            if not active_writes:
                del _ACTIVE_WRITES[spark]
                for name, value in original_settings.items():
                    spark.conf.set(name, value)
