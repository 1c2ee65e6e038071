"""Read text files as numbered lines."""

import logging
import posixpath
import re
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from pitchwork.errors import DataError
from pitchwork.functions.sql import literal, aliased_columns
from pitchwork.operators.skew import lookup_join, materialize_for_size_estimate
from pitchwork.session import checkpointed
from pitchwork.sources.files import walk_levels, require_path, strip_scheme
from pitchwork.sources.tables import create_local_table

log = logging.getLogger(__name__)

CSV_NAME = re.compile(r"\.csv(\.gz|\.bz2)?\Z", re.IGNORECASE)
_READABLE_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_SCHEME_AND_HOST = "^[^/]*:(//[^/]*)?"


def plain_path_expr(uri: str) -> str:
    """Return a SQL expression that strips the scheme and host from a Spark file URI and percent-decodes it."""
    return f"url_decode(replace(regexp_replace({uri}, '{_SCHEME_AND_HOST}', ''), '+', '%2B'))"


def is_csv_source(spark: SparkSession, path: str) -> bool:
    """Return whether the shallowest data files under ``path`` are CSV rather than Parquet."""
    for level in walk_levels(spark, path):
        if any(name.endswith(".parquet") for name in level):
            return False
        if any(map(CSV_NAME.search, level)):
            return True
    return False


def read_csv_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a CSV file, or a folder of them recursively, as ``file_name``, ``line_no`` and ``line``.

    File names are relative to the folder, and ``.csv`` is matched case-insensitively. ``line_end`` is the line
    separator and defaults to any line break. Large files are split into blocks and read in parallel, with line
    numbers continuing across blocks.

    Every CSV file appears in the result. A zero-byte file yields one empty line. A file that Spark skips, such as
    one whose name starts with ``_`` or ``.``, yields a null line numbered 0. Non-CSV files are logged.
    """
    require_path(spark, path)
    text_df = spark.read.text(
        str(path),
        lineSep=line_end,
        pathGlobFilter=_READABLE_CSV_GLOB,
        recursiveFileLookup=True,
    )
    placeholders = _list_placeholder_lines(
        spark,
        path,
        {unquote(re.sub(_SCHEME_AND_HOST, "", uri)) for uri in text_df.inputFiles()},
    )
    if not placeholders:
        raise DataError(f"no CSV files at {path}")

    block_cols = aliased_columns(
        uri=plain_path_expr("_metadata.file_path"), start="_metadata.file_block_start"
    )
    indexed_df = checkpointed(
        text_df.select(
            *block_cols,
            *aliased_columns(serial="monotonically_increasing_id()", line="value"),
        )
    )
    blocks_df = indexed_df.groupBy("uri", "start").agg(
        *aliased_columns(opening="min(serial)", size="count(*)")
    )
    lines_before = "sum(size) OVER (PARTITION BY uri ORDER BY start) - size"
    offsets_df = materialize_for_size_estimate(
        blocks_df.selectExpr("uri", "start", f"{lines_before} - opening AS shift")
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["uri", "start"], is_measured=True)
    lines_df = joined_df.selectExpr("uri", "serial + shift + 1 AS line_no", "line")
    placeholders_df = create_local_table(
        spark, placeholders, "uri string, line_no long, line string"
    ).join(offsets_df, "uri", "left_anti")

    root = literal(strip_scheme(spark, path) + "/")
    file_name_expr = f"if(startswith(uri, {root}), substr(uri, length({root}) + 1), uri) AS file_name"
    return lines_df.union(placeholders_df).selectExpr(file_name_expr, "line_no", "line")


def _list_placeholder_lines(
    spark: SparkSession, path: str, readable: set[str]
) -> list[dict]:
    """Return a placeholder row for each CSV file, to be used if the file yields no lines."""
    entries = {
        re.sub(_SCHEME_AND_HOST, "", entry)
        for entry in chain.from_iterable(walk_levels(spark, path))
    }
    unread_paths = sorted(entries - set(map(posixpath.dirname, entries)) - readable)
    for file_path in unread_paths:
        if (
            not CSV_NAME.search(file_path)
            and posixpath.basename(file_path) != "_SUCCESS"
        ):
            log.warning("not a CSV file, so not read: %s", file_path)
    skipped = [
        {"uri": uri, "line_no": 0, "line": None}
        for uri in filter(CSV_NAME.search, unread_paths)
    ]
    return [{"uri": uri, "line_no": 1, "line": ""} for uri in readable] + skipped
