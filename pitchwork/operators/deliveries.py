"""Ingestion of delivered player CSV files, given as rows of ``file_name``, 1-based ``line_no`` and ``line``.

Each file is parsed using its own header. Lines are parsed independently and joined to their header, so a file of any
size is distributed across the cluster. Empty lines are skipped and short ones are padded with nulls. Line number 0
is a sentinel for a file that could not be opened.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from pitchwork.domain import ALL_FEATURES, FOOT, GROUP, RECORD_KEY, TARGET, TARGET_RANGE
from pitchwork.functions.csv_fields import (
    field_count,
    split_fields,
    has_unclosed_quote,
    is_decimal,
    is_integer,
    null_if_token,
    mask_quoted_fields,
    try_parse_as,
)
from pitchwork.functions.players import (
    GOALKEEPER_CONDITIONS,
    UNEXPECTED_FOOT,
    population_from,
)
from pitchwork.functions.sql import (
    case_when,
    first_match,
    literal,
    aliased_columns,
    quoted,
)
from pitchwork.operators.ranking import top_k
from pitchwork.operators.skew import UNCOMPRESSED_OPTIONS, lookup_join, spread
from pitchwork.sources.tables import stage_table

TRAINING_COLUMNS = sorted({GROUP, TARGET, *ALL_FEATURES})

# The reason an entire file is rejected; null if it is readable.
_REJECTION_REASON = first_match(
    {
        "unreadable_name": "skipped",
        "no_header": "header IS NULL",
        "unclosed_quote": "unclosed",
        "too_many_fields": "widest > size(header)",
    }
)
_IS_DATA_LINE = "(line_no != 1 AND line != '')"


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column names of every file that has a header line."""
    header_lines = lines.filter("line_no = 1 AND line != ''")
    return header_lines.select(
        "file_name", *aliased_columns(header=split_fields("line"))
    )


def inspect_files(lines: DataFrame, **figures: str) -> DataFrame:
    """Return each file's ``header``, ``row_count``, extra aggregates from ``figures``, and any rejection ``reason``."""
    return _inspect(lines, parse_headers(lines), **figures)


def _inspect(lines: DataFrame, file_headers: DataFrame, **figures: str) -> DataFrame:
    agg_exprs = {
        "row_count": f"count_if({_IS_DATA_LINE})",
        "skipped": "bool_or(line_no = 0)",
        "unclosed": f"bool_or({has_unclosed_quote('outline')})",
        "widest": f"max({field_count('outline')})",
    }
    file_stats = (
        lines.select("*", *aliased_columns(outline=mask_quoted_fields("line")))
        .groupBy("file_name")
        .agg(*aliased_columns(**agg_exprs, **figures))
    )
    joined = file_stats.join(file_headers, "file_name", "left")
    return joined.select(
        "file_name",
        "header",
        "row_count",
        *figures,
        *aliased_columns(reason=_REJECTION_REASON),
    )


def _header_indices(names: list[str]) -> str:
    """Build SQL for the 0-based index of each name's first occurrence in the header, or -1 if absent."""
    return f"transform({literal(names)}, name -> int(array_position(header, name)) - 1)"


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate each file for training, reporting the first failed check or 'ok'."""
    file_headers = parse_headers(lines)
    column_indices = file_headers.selectExpr(
        "file_name", f"{_header_indices([TARGET, FOOT])} AS places"
    )
    value_exprs = {
        name: f"if({_IS_DATA_LINE}, {null_if_token(f'get(fields, places[{index}])')}, NULL)"
        for index, name in enumerate([TARGET, FOOT])
    }
    parsed_lines = (
        lookup_join(spread(lines), column_indices, ["file_name"], "left")
        .select("*", *aliased_columns(fields=split_fields("line")))
        .select("*", *aliased_columns(**value_exprs))
    )
    files = _inspect(
        parsed_lines,
        file_headers,
        targets=f"count({TARGET})",
        text_targets=f"count_if(NOT {is_decimal(TARGET)})",
        wild_targets=f"count_if(try_cast({TARGET} AS double) NOT BETWEEN {TARGET_RANGE[0]} AND {TARGET_RANGE[1]})",
        odd_feet=f"count_if({UNEXPECTED_FOOT})",
    )
    has_target = f"array_contains(header, '{TARGET}')"
    missing_columns = f"array_except({literal(TRAINING_COLUMNS)}, header)"
    failure_conditions = {
        "unreadable": "reason IS NOT NULL",
        "no_rows": "row_count = 0",
        "no_target": f"NOT {has_target}",
        "target_not_numeric": "text_targets > 0",
        "target_out_of_range": "wild_targets > 0",
        "no_position_column": f"NOT arrays_overlap(header, {literal(list(GOALKEEPER_CONDITIONS))})",
        "missing_columns": f"size({missing_columns}) > 0",
        "no_target_values": "targets = 0",
        "unexpected_foot": "odd_feet > 0",
    }
    stats = {
        "missing_columns": missing_columns,
        "row_count": "row_count",
        "column_count": "size(header)",
        "missing_targets": f"if({has_target}, row_count - targets, NULL)",
    }
    stats_if_readable = {
        name: f"if(reason IS NULL, {expr}, NULL)" for name, expr in stats.items()
    }
    return files.select(
        "file_name",
        *aliased_columns(
            verdict=first_match(failure_conditions, otherwise="ok"), **stats_if_readable
        ),
    )


def infer_column_types(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Infer each column's type and count its missing values, scanning all rows of the readable, non-empty ``files``.

    Integer columns with missing values are inferred as 'float', as are all-null columns.
    """
    cells = (
        spread(lines.filter(_IS_DATA_LINE))
        .selectExpr("file_name", f"posexplode({split_fields('line')}) AS (place, text)")
        .selectExpr("file_name", "place", f"{null_if_token('text')} AS value")
    )
    type_precedence = first_match(
        {0: f"value IS NULL OR {is_integer('value')}", 1: is_decimal("value")},
        otherwise=2,
    )
    column_stats = cells.groupBy("file_name", "place").agg(
        *aliased_columns(present="count(value)", grade=f"max({type_precedence})")
    )
    readable_files = files.filter("reason IS NULL AND row_count > 0")
    columns = readable_files.selectExpr(
        "file_name", "row_count", "posexplode(header) AS (place, column_name)"
    )
    inferred_type = first_match(
        {"text": "grade = 2", "integer": "grade = 0 AND present = row_count"},
        otherwise="float",
    )
    return columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        *aliased_columns(
            column_no="place + 1",
            column_name="column_name",
            missing_count="row_count - coalesce(present, 0)",
            inferred_type=inferred_type,
            is_numeric=f"{inferred_type} != 'text'",
        ),
    )


def parse_records(lines: DataFrame, files: DataFrame, schema: StructType) -> DataFrame:
    """Parse the data lines of the readable ``files`` (from :func:`inspect_files`) into rows of ``schema``.

    Missing columns and unparseable numbers become null. Each row also keeps its ``file_name`` and ``line_no``, and
    gets a ``population`` derived from its file's highest-priority position column, if there is one.
    """
    names_by_type: dict = {}
    for field in schema:
        names_by_type.setdefault(field.dataType, []).append(field.name)
    # Casting all columns of a type in one transform keeps the generated code small, regardless of table width.
    index_exprs, array_exprs, column_exprs = {}, {}, {}
    for type_index, (data_type, names) in enumerate(names_by_type.items()):
        parse_expr = try_parse_as("get(fields, place)", data_type)
        index_exprs[f"places_{type_index}"] = _header_indices(names)
        array_exprs[f"values_{type_index}"] = (
            f"transform(places_{type_index}, place -> {parse_expr})"
        )
        column_exprs |= {
            name: f"values_{type_index}[{index}] AS {quoted(name)}"
            for index, name in enumerate(names)
        }
    position_columns = [name for name in GOALKEEPER_CONDITIONS if name in column_exprs]
    position_source = f"get(array_intersect(cast({literal(position_columns)} AS array<string>), header), 0)"
    file_layouts = files.filter("reason IS NULL").select(
        "file_name", *aliased_columns(position_source=position_source, **index_exprs)
    )

    metadata_columns = ["file_name", "line_no", "position_source"]
    population = case_when(
        "position_source",
        {name: population_from(name) for name in position_columns},
        "string(NULL)",
    )
    return (
        lookup_join(spread(lines.filter(_IS_DATA_LINE)), file_layouts, ["file_name"])
        .selectExpr(
            "*",
            f"transform({split_fields('line')}, text -> {null_if_token('text')}) AS fields",
        )
        .select(*metadata_columns, *aliased_columns(**array_exprs))
        .selectExpr(*metadata_columns, *(column_exprs[name] for name in schema.names))
        .withColumn("population", F.expr(population))
        .drop("position_source")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest row per record key, by ``file_name`` and then ``line_no`` where those columns exist."""
    order = [desc(name) for name in ("file_name", "line_no") if name in records.columns]
    return top_k(records, RECORD_KEY, order or RECORD_KEY, limit=1, rank="_place").drop(
        "_place"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate like :func:`get_latest_records`, shuffling only rows with duplicate keys. Keeps all null-key rows."""
    duplicate_keys = stage_table(
        records.groupBy(*RECORD_KEY).count().filter("count > 1").drop("count"),
        **UNCOMPRESSED_OPTIONS,
    )
    unique_rows, duplicate_rows = (
        lookup_join(records, duplicate_keys, RECORD_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(get_latest_records(duplicate_rows)).selectExpr(
        *map(quoted, records.columns)
    )


def upsert_records(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert ``incoming_df``, which must have one row per key, into ``existing_df`` regardless of source file.

    Existing rows are not shuffled as long as the incoming key set is small enough to broadcast.
    """
    unchanged_df = lookup_join(
        existing_df, incoming_df.select(*RECORD_KEY), RECORD_KEY, "left_anti"
    )
    return unchanged_df.unionByName(incoming_df, allowMissingColumns=True).selectExpr(
        *map(quoted, existing_df.columns)
    )


def get_upsert_actions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the upsert action ('updated' or 'inserted') and source file of each incoming record."""
    incoming_keys = incoming_df.selectExpr(*RECORD_KEY, "file_name AS source_file")
    matched_keys = lookup_join(
        existing_df.select(*RECORD_KEY), incoming_keys, RECORD_KEY, "left_semi"
    ).distinct()
    updated = matched_keys.selectExpr("*", "'updated' AS action")
    return incoming_keys.join(updated, list(RECORD_KEY), "left").fillna(
        "inserted", "action"
    )
