"""Read CSV files with headers into one DataFrame, inferring the schema from all values.

Spark's built-in reader needs one task per file for multiline quoted fields, and the same header in every file.
This reader splits files into blocks, reassembles lines into records across the cluster, and parses fields with Arrow.
"""

from collections.abc import Iterator, Mapping
from enum import IntEnum

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from pitchwork.errors import DataError
from pitchwork.functions.csv_fields import (
    NULL_TOKENS,
    field_count,
    has_unclosed_quote,
    mask_quoted_fields,
)
from pitchwork.functions.sql import aliased_columns
from pitchwork.operators.deliveries import inspect_files
from pitchwork.operators.skew import UNCOMPRESSED_OPTIONS, lookup_join
from pitchwork.sources.tables import stage_table
from pitchwork.sources.text_files import read_csv_lines

# Every distinct header is serialised into the task closure, so folders over this limit are rejected.
MAX_HEADERS = 1000
LINES_PER_STRETCH = 4096

_NUMBER_PATTERN = r"^ *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf) *$"
_QUOTE_COUNT_EXPR = """(octet_length(line) - octet_length(replace(line, '"', '')))"""
_ODD_QUOTE_LINE_NO_EXPR = f"if({_QUOTE_COUNT_EXPR} % 2 = 1, line_no, NULL)"
_TRIMMED_LINE_EXPR = r"trim(TRAILING '\r' FROM line)"

Headers = Mapping[int, list[str]]


class InferredType(IntEnum):
    """Column types in widening order. A double cannot represent every long integer exactly."""

    INTEGER, LONG_INTEGER, DECIMAL, TEXT = range(4)


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder, matching columns by name and inferring the schema without sampling.

    Null tokens become null, empty lines are skipped and short rows are padded. Integer columns become bigint, other
    numeric columns (including infinities) become double, and the rest keep their original strings. Integer columns
    with nulls become double unless that could lose precision. Raises ``DataError`` if a file cannot be parsed.
    """
    records, file_stats = _assemble_records(read_csv_lines(spark, path, line_end="\n"))
    layouts = file_stats.where("row_count > 0").select(
        "*", *aliased_columns(layout="xxhash64(to_json(header))")
    )
    headers = dict(
        map(tuple, layouts.select("layout", "header").distinct().take(MAX_HEADERS + 1))
    )
    if not headers:
        raise DataError("the CSV input has a header but no data")
    if len(headers) > MAX_HEADERS:
        raise DataError(
            f"the files at {path} have more than {MAX_HEADERS} different headers"
        )

    field_counts = layouts.selectExpr(
        "file_name", "layout", "size(header) AS width", "narrowest"
    )
    rows = lookup_join(
        records.where("line_no > 1 AND line != ''"), field_counts, ["file_name"]
    )
    padded_line_expr = (
        f"line || repeat(',', width - {field_count(mask_quoted_fields('line'))})"
    )
    rows = rows.selectExpr(
        "layout", f"if(narrowest < width, {padded_line_expr}, line) AS line"
    )
    schema = _infer_schema(rows, headers)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_count, raw_columns in _split_into_columns(batches, headers):
            columns = [
                (
                    _cast_strings(raw_columns[f.name], f.type)
                    if f.name in raw_columns
                    else pa.nulls(row_count, f.type)
                )
                for f in schema
            ]
            yield pa.record_batch(columns, schema)

    return rows.mapInArrow(parse_batches, from_arrow_schema(schema))


def _assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the CSV records and per-file statistics. Lines are merged only if one has an unclosed quote."""
    unquoted_newline_expr = (
        r"bool_or(contains(outline, '\n') OR contains(outline, '\r'))"
    )
    chunk_stats = _summarise_chunk_quotes(lines)
    for multiline in (
        (True,) if _has_definite_unclosed_quote(lines, chunk_stats) else (False, True)
    ):
        raw_records = _join_quoted_lines(lines, chunk_stats) if multiline else lines
        records = raw_records.selectExpr(
            "file_name", "line_no", f"{_TRIMMED_LINE_EXPR} AS line"
        )
        file_stats = stage_table(
            inspect_files(
                records,
                bare_break=unquoted_newline_expr,
                narrowest=f"min({field_count('outline')})",
            )
        )
        invalid_file = file_stats.where("reason IS NOT NULL OR bare_break").first()
        if not invalid_file:
            return records, file_stats
        if file_stats.where("reason = 'unclosed_quote'").isEmpty():
            break
    raise DataError(
        f"cannot parse {invalid_file.file_name}: {invalid_file.reason or 'stray_quote_or_line_break'}"
    )


def _assign_chunks(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", f"line_no div {LINES_PER_STRETCH} AS stretch")


def _summarise_chunk_quotes(lines: DataFrame) -> DataFrame:
    """Summarise the *odd-quote* lines (those with an odd number of quotes) in each chunk of each file."""
    flagged_lines = _assign_chunks(lines).selectExpr(
        "*", f"{_ODD_QUOTE_LINE_NO_EXPR} AS odd_line"
    )
    aggregations = aliased_columns(
        odd_lines="count(odd_line)",
        first_odd="min(odd_line)",
        last_odd="max(odd_line)",
        blank_header=f"bool_or(line_no = 1 AND {_TRIMMED_LINE_EXPR} = '')",
    )
    return stage_table(
        flagged_lines.groupBy("file_name", "stretch").agg(*aggregations),
        **UNCOMPRESSED_OPTIONS,
    )


def _has_definite_unclosed_quote(lines: DataFrame, chunk_stats: DataFrame) -> bool:
    """Return whether line-by-line validation is certain to report an unclosed quote. Stops at the first match."""
    if not chunk_stats.selectExpr(
        "sum(odd_lines) > 0 AND NOT bool_or(blank_header)"
    ).first()[0]:
        return False
    return not lines.where(
        f"{_ODD_QUOTE_LINE_NO_EXPR} IS NOT NULL AND {has_unclosed_quote(mask_quoted_fields(_TRIMMED_LINE_EXPR))}"
    ).isEmpty()


def _join_quoted_lines(lines: DataFrame, chunk_stats: DataFrame) -> DataFrame:
    """Merge multiline records. A line preceded by an odd number of quotes in its file continues the previous record.

    A multiline record spans from one odd-quote line to the next. Each line is partitioned by the chunk in which its
    record starts, so a single shuffle both orders the lines and colocates those of each record.
    """
    if (
        unbalanced_file := chunk_stats.groupBy("file_name")
        .agg(*aliased_columns(total="sum(odd_lines)"))
        .where("total % 2 = 1")
        .first()
    ):
        raise DataError(f"cannot parse {unbalanced_file.file_name}: unclosed_quote")
    is_continuation = (
        "earlier IS NOT NULL AND (first_odd IS NULL OR line_no <= first_odd)"
    )
    start_chunk_expr = (
        f"if({is_continuation}, earlier div {LINES_PER_STRETCH}, stretch) AS home"
    )
    with_start_chunk = _with_open_quote_context(lines, chunk_stats).selectExpr(
        *lines.columns, start_chunk_expr, f"{_ODD_QUOTE_LINE_NO_EXPR} AS odd_line"
    )
    preceding_window = "OVER (PARTITION BY file_name, home ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_record_id = with_start_chunk.selectExpr(
        "*",
        f"if(count(odd_line) {preceding_window} % 2 = 1, max(odd_line) {preceding_window}, line_no) AS record",
    )
    concat_lines_expr = (
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    records = with_record_id.groupBy("file_name", "home", "record").agg(
        *aliased_columns(line=concat_lines_expr)
    )
    return stage_table(records.drop("home").toDF(*lines.columns))


def _with_open_quote_context(lines: DataFrame, chunk_stats: DataFrame) -> DataFrame:
    """Add each line's chunk index (``stretch``), plus quote context for chunks that start inside a quoted field.

    ``first_odd`` is the chunk's first odd-quote line and ``earlier`` is the last one before the chunk. The window runs
    over chunk statistics so that no window partition has to hold all of a file's lines.
    """
    preceding_window = "OVER (PARTITION BY file_name ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    join_keys = ["file_name", "stretch"]
    open_quote_line_expr = f"if(sum(odd_lines) {preceding_window} % 2 = 1, max(last_odd) {preceding_window}, NULL) AS earlier"
    continuation_chunks = chunk_stats.selectExpr(
        *join_keys, "first_odd", open_quote_line_expr
    ).where("earlier IS NOT NULL")
    return _assign_chunks(lines).join(continuation_chunks, join_keys, "left")


def _split_into_columns(
    batches: Iterator[pa.RecordBatch], headers: Headers
) -> Iterator[tuple[int, dict[str, pa.Array]]]:
    """Yield the row count and string columns per batch and header. Duplicate column names use the first occurrence."""
    for batch in batches:
        for layout in pc.unique(batch["layout"]):
            header, lines = headers[layout.as_py()], batch["line"].filter(
                pc.equal(batch["layout"], layout)
            )
            positional_names = list(map(str, range(len(header))))
            # Prepend an empty line so the parser does not treat the start of the first field as a byte order mark.
            data = "\n".join(["", *lines.to_pylist(), ""]).encode()
            table = csv.read_csv(
                pa.py_buffer(data),
                csv.ReadOptions(
                    column_names=positional_names,
                    use_threads=False,
                    block_size=len(data),
                ),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(
                    column_types=dict.fromkeys(positional_names, pa.string()),
                    null_values=NULL_TOKENS,
                    strings_can_be_null=True,
                ),
            )
            yield len(lines), {
                name: table[header.index(name)].combine_chunks() for name in header
            }


def _infer_schema(rows: DataFrame, headers: Headers) -> pa.Schema:
    def profile_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_count, raw_columns in _split_into_columns(batches, headers):
            column_stats = [
                {
                    "name": name,
                    "place": position,
                    "kind": int(_infer_type(values)),
                    "present": row_count - values.null_count,
                }
                for position, (name, values) in enumerate(raw_columns.items())
            ]
            yield pa.RecordBatch.from_pylist(
                [
                    *column_stats,
                    {"name": None, "place": -1, "kind": 0, "present": row_count},
                ]
            )

    grouped_stats = rows.mapInArrow(
        profile_columns, "name string, place long, kind long, present long"
    ).groupBy("name")
    summary = grouped_stats.agg(
        *aliased_columns(place="min(place)", kind="max(kind)", present="sum(present)")
    ).collect()
    totals, *columns = sorted(summary, key=lambda column: (column.place, column.name))

    def resolve_arrow_type(inferred_type: int, has_no_nulls: bool) -> pa.DataType:
        if inferred_type == InferredType.LONG_INTEGER or (
            inferred_type == InferredType.INTEGER and has_no_nulls
        ):
            return pa.int64()
        return pa.string() if inferred_type == InferredType.TEXT else pa.float64()

    return pa.schema(
        {
            column.name: resolve_arrow_type(
                column.kind, column.present == totals.present
            )
            for column in columns
        }
    )


def _infer_type(strings: pa.Array) -> InferredType:
    distinct_values = pc.unique(strings).drop_null()

    def all_match(pattern: str) -> bool:
        return pc.all(
            pc.match_substring_regex(distinct_values, pattern), min_count=0
        ).as_py()

    if not all_match(_NUMBER_PATTERN):
        return InferredType.TEXT
    if all_match("^ *[+-]?[0-9]{1,15} *$"):
        return InferredType.INTEGER
    try:
        _cast_strings(distinct_values, pa.int64())
    except pa.ArrowInvalid:
        return InferredType.DECIMAL
    return InferredType.LONG_INTEGER


def _cast_strings(strings: pa.Array, data_type: pa.DataType) -> pa.Array:
    return (
        strings
        if data_type == pa.string()
        else pc.ascii_trim(strings, " +").cast(data_type)
    )
