"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from pitchwork.operators import associations, filters, skew, splitting


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark):
    """Lower every size threshold so that small tables use the query plans meant for very large, skewed tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.optimizer.windowGroupLimitThreshold": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.shuffle.partitions": "3",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(skew, "ROWS_PER_TASK", 20)
        patch.setattr(skew, "SMALL_INPUT_BYTES", 0)
        patch.setattr(splitting, "BUCKET_DIGITS", 1)
        patch.setattr(associations, "MAX_TASK_GROUP", 30)
        patch.setattr(filters, "MAX_DIRECT_REQUESTS", 2)
        yield


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _values_match(left, right, tolerance) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows in any order, comparing floats within ``tolerance``."""
    actual = sorted(
        map(tuple, actual.collect() if hasattr(actual, "collect") else actual),
        key=_sort_key,
    )
    expected = sorted(
        map(tuple, expected.collect() if hasattr(expected, "collect") else expected),
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql: str, data_dir, tolerance=1e-9):
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        assert_same_rows(df, result.fetchall(), tolerance)


def index_by_key(df, *keys) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
