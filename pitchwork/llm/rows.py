"""Helpers for building row keys and content hashes, and for adding columns without name collisions."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

DIGEST_TYPE = "struct<high: long, low: long>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def decode_utf8(text: pa.BinaryScalar) -> str:
    """Decode a value from ``encode_utf8`` inside a task. Invalid UTF-8 bytes become replacement characters."""
    return text.as_py().decode(errors="replace")


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash of ``value``. A 64-bit hash would likely have collisions among ten billion values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def row_key(id_col: str, text_col: str) -> Column:
    """Build an (id, text hash) key that sorts by id and distinguishes documents with null or duplicate ids."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("content"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow lookup table that grows with the corpus.

    This stops Spark from broadcasting it based on its compressed size, and avoids sorting the wide side.
    """
    return lookup.hint("shuffle_hash")


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    bounded: bool = False,
) -> DataFrame:
    """Left join ``df`` to ``lookup`` and add or replace the columns returned by ``build_columns(match)``.

    ``join_key`` is matched against the unique ``key`` column of ``lookup``. ``match`` is the matching row as a
    struct, or null if there is none. ``lookup`` is broadcast only if its size is known to be ``bounded``. Otherwise
    it should be materialized, so that Spark can split skewed join partitions.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "match")
    keyed_lookup = lookup.select(
        col("key").alias(key_col), struct(*lookup.columns).alias(match_col)
    )
    hinted_lookup = (
        broadcast(keyed_lookup) if bounded else hint_shuffle_hash(keyed_lookup)
    )
    joined = df.withColumn(key_col, join_key).join(hinted_lookup, key_col, "left")
    return joined.withColumns(build_columns(col(match_col))).drop(key_col, match_col)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = 256
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of at most ``max_rows`` rows to keep per-batch results small."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
