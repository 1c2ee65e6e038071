"""Small-file I/O and folder listings using the same Hadoop file systems as Spark."""

import itertools
import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pitchwork.errors import DataError
from pitchwork.functions.paths import to_portable_path
from pitchwork.session import new_work_folder


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Glob patterns are supported."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise DataError(f"input path does not exist: {path}")


def strip_scheme(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its URI scheme or authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def recorded_path(spark: SparkSession, path: str, project_root: str) -> str:
    """Return a portable job path for result documents, without the scheme, host or folders outside the project root."""
    fs_path_pairs = (
        _get_fs_and_path(spark, raw_path) for raw_path in (path, project_root)
    )
    return to_portable_path(
        *(fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in fs_path_pairs)
    )


def _get_status_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths in a ``FileStatus`` array, fetched in bulk to avoid a JVM call per path."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return _get_status_paths(spark, fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        map(posixpath.basename, _get_status_paths(spark, fs.listStatus(hadoop_path)))
    )


def walk_levels(spark: SparkSession, path: str) -> Iterator[list[str]]:
    """Walk ``path`` breadth-first, yielding the full paths at each depth. Unlike Spark, this includes hidden files."""
    return itertools.takewhile(
        bool,
        (glob_paths(spark, str(path) + "/*" * depth) for depth in itertools.count()),
    )


def read_text(spark: SparkSession, path: str) -> str:
    require_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a result document as strict, indented JSON, replacing an existing file only after the write completes."""
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    write_text(spark, temp_path, json.dumps(document, indent=2, allow_nan=False) + "\n")
    (fs, hadoop_path), (_, temp_hadoop_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, temp_path)
    if fs.exists(hadoop_path):
        file_context_cls, rename_enum = (
            getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
            for name in ("FileContext", "Options$Rename")
        )
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_hadoop_path, hadoop_path, options
        )
    elif not fs.rename(temp_hadoop_path, hadoop_path):
        raise DataError(f"could not publish {path}")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it recursively on exit."""
    folder = new_work_folder(spark, "temporary")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


class VersionedFolder:
    """A folder of numbered versions. Versions are immutable, so an interrupted write cannot corrupt an earlier one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._made: list[str] = []

    def _numbers(self) -> list[int]:
        names = list_names(self.spark, self.folder)
        return sorted(
            int(name[1:])
            for name in names
            if name.startswith("v") and name[1:].isdecimal()
        )

    def _path(self, number: int) -> str:
        return f"{self.folder}/v{number:06d}"

    def newest_first(self) -> list[str]:
        return [self._path(number) for number in reversed(self._numbers())]

    def next_path(self) -> str:
        """Return the next version's path, which sorts after all existing versions."""
        self._made.append(self._path(max(self._numbers(), default=0) + 1))
        return self._made[-1]

    def add_text(self, text: str) -> None:
        """Write a new version to a temporary file, then rename it to its versioned path."""
        path = self.next_path()
        write_text(self.spark, f"{path}.partial", text)
        fs, hadoop_path = _get_fs_and_path(self.spark, path)
        if not fs.rename(hadoop_path.suffix(".partial"), hadoop_path):
            raise DataError(f"could not publish {path}; is another job writing there?")

    def prune(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions created by this instance. Versions from other runs are kept."""
        created_paths = list(dict.fromkeys(self._made))
        for path in created_paths[:-keep]:
            fs, hadoop_path = _get_fs_and_path(self.spark, path)
            fs.delete(hadoop_path, True)
        self._made = created_paths[-keep:]
