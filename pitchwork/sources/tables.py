"""Read, write and stage Parquet tables."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchwork.errors import DataError
from pitchwork.session import new_work_folder
from pitchwork.sources.files import (
    list_names,
    require_path,
    temporary_folder,
    strip_scheme,
)

_STAGING_FOLDER: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path)
    return spark.read.parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table may be a single file or a folder."""
    return read_parquet(spark, table_path(data_dir, name))


def require_replaceable(path: str, *input_dfs: DataFrame) -> None:
    """Raise ``DataError`` if ``path`` contains files that are not Spark output or are read by ``input_dfs``."""
    spark = input_dfs[0].sparkSession
    names = list_names(spark, path)
    if unexpected_files := [
        name
        for name in names
        if not name.startswith(("part-", "_", ".")) and "=" not in name
    ]:
        raise DataError(
            f"will not replace {path}: it holds files that no job wrote, such as {unexpected_files[0]}"
        )
    if names:
        path_prefix = f"{strip_scheme(spark, path)}/"
        if any(
            path_prefix in unquote(uri) for df in input_dfs for uri in df.inputFiles()
        ):
            raise DataError(f"will not replace {path}: it is an input of this job")


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, failing if ``path`` contains ``df``'s own input or unrelated files."""
    require_replaceable(path, df)
    return df.write.mode("overwrite")


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete tables created by :func:`stage_table` in this context on exit. Write any results before leaving it."""
    with temporary_folder(spark) as folder:
        token = _STAGING_FOLDER.set(folder)
        try:
            yield
        finally:
            _STAGING_FOLDER.reset(token)


def stage_table(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` in the shared folder. Unlike a checkpoint, this gives the optimizer its actual size."""
    folder = _STAGING_FOLDER.get()
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else new_work_folder(df.sparkSession, "staged")
    )
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, ignoring keys that are not in ``schema``."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
