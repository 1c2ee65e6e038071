"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes only need to be sorted by their first ``min_length`` bytes: groups with equal prefixes are exactly the
repeated windows. The most significant digit, which partitions suffixes across the cluster, is the window's anchor
(minimizer) rather than its leading bytes. Adjacent windows usually share an anchor, so they are shuffled as one excerpt
instead of one row each, and excerpts whose anchor occurs only once are skipped. Within a bucket, the sort compares
raw bytes, so hash collisions cannot cause false matches.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pitchwork.errors import require_columns, require_integer
from pitchwork.llm.rows import (
    hint_shuffle_hash,
    digest,
    slice_batches,
    row_key,
    encode_utf8,
    with_lookup_columns,
)
from pitchwork.llm.storage import Materializer, materialize, workspace
from pitchwork.llm.suffixes import (
    DIGIT_BYTES,
    iter_anchor_segments,
    concat_ranges,
    find_repeated_suffixes,
)
from pitchwork.operators.skew import spread

MIN_LENGTH = 400

# Anchor length as a fraction of the window length in each round. Hot buckets are repartitioned by the next, longer
# anchor; in the last round, only equal windows share a bucket.
ANCHOR_LENGTH_RATIOS = (0.32, 0.92, 1.0)
MAX_BUCKET_EXCERPTS = 1024

# Buckets are sorted in batches of about this many excerpts.
EXCERPTS_PER_BATCH = 256

SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed. Matches are computed on the original input. They may overlap or lie in the same
    document, but never cross document boundaries.

    Returns every row with ``n_bytes``, ``spans`` (the maximal removed ranges, from ``start`` to ``end`` exclusive) and
    ``kept``, overwriting existing columns with those names. ``kept`` is binary because a span may split a character.
    Null text is treated as empty. Each row is a separate document even if its id is null or duplicated, so duplicate
    rows count as repeats.
    """
    require_columns(docs, [id_col, text_col])
    require_integer("min_length", min_length, minimum=DIGIT_BYTES)
    key = row_key(id_col, text_col)
    data = encode_utf8(text_col)
    anchor_lengths = sorted(
        {max(round(ratio * min_length), DIGIT_BYTES) for ratio in ANCHOR_LENGTH_RATIOS}
    )
    with workspace(docs.sparkSession) as materializer:
        texts = docs.select(key.alias("key"), data.alias("data"))
        repeated_spans = materialize(
            _find_repeated_spans(texts, min_length, anchor_lengths, materializer)
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        remaining_bytes = arrow_udf(_remove_spans, "binary")(
            when(match.isNotNull(), data), match["spans"]
        )
        return {
            "n_bytes": octet_length(data).cast("long"),
            "spans": coalesce(match["spans"], array().cast(SPANS_TYPE)),
            "kept": coalesce(remaining_bytes, data),
        }

    return with_lookup_columns(docs, key, repeated_spans, build_output_columns)


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    materializer: Materializer,
) -> DataFrame:
    """Given rows of ``key`` and ``data``, return the merged ``spans`` for each key that has repeated windows."""
    segments = materializer(
        _compute_anchor_segments(spread(texts), length, anchor_lengths[0])
    )
    anchor_counts = segments.groupBy("anchor").agg(
        count("*").alias("excerpts"), F.sum("sightings").alias("sightings")
    )
    buckets = materializer(
        anchor_counts.filter("sightings > 1").withColumn(
            "crowded", col("excerpts") > MAX_BUCKET_EXCERPTS
        )
    )
    num_excerpts, has_hot_buckets = buckets.agg(
        coalesce(F.sum("excerpts"), lit(0)), bool_or("crowded")
    ).first()
    num_batches = num_excerpts // EXCERPTS_PER_BATCH + 1

    segments_agg = collect_set(struct("anchor", "crowded", "start", "windows")).alias(
        "cuts"
    )
    candidate_segments = materializer(
        segments.join(buckets, "anchor").groupBy("key").agg(segments_agg)
    )
    excerpts = _extract_excerpts(
        texts.join(hint_shuffle_hash(candidate_segments), "key"), length
    )
    if not has_hot_buckets:
        return _merge_spans(_find_repeats_by_suffix_sort(excerpts, length, num_batches))

    excerpts = materializer(excerpts)
    hot_excerpts = excerpts.filter("crowded").withColumn("variant", digest("data"))
    variant_spans = materializer(
        _find_hot_bucket_spans(
            hot_excerpts, length, anchor_lengths[1:], num_batches, materializer
        )
    ).toDF("variant", "spans")
    matched_excerpts = hot_excerpts.select(
        "key", col("start").alias("base"), "variant"
    ).join(variant_spans, "variant")
    relative_spans = matched_excerpts.select("key", "base", inline("spans"))
    spans = relative_spans.selectExpr(
        "key", "base + start AS start", "base + end AS end"
    )
    return _merge_spans(
        spans.union(
            _find_repeats_by_suffix_sort(
                excerpts.filter("NOT crowded"), length, num_batches
            )
        )
    )


def _find_hot_bucket_spans(
    hot_excerpts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    num_batches: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the repeated spans within each distinct excerpt of the hot buckets.

    An excerpt that occurs more than once is repeated in full. All copies of a window share a bucket, so the remaining
    repeats can be found by treating the distinct excerpts as a separate corpus.
    """
    first_aggs = [first(name).alias(name) for name in ("anchor", "data")]
    variants = materializer(
        hot_excerpts.groupBy(col("variant").alias("key")).agg(
            *first_aggs, count("*").alias("copies")
        )
    )
    variants = variants.withColumn("start", lit(0).cast("long"))
    if anchor_lengths:
        nested_spans = _find_repeated_spans(
            variants.select("key", "data"), length, anchor_lengths, materializer
        )
        partial_spans = nested_spans.select("key", inline("spans"))
    else:
        partial_spans = _find_repeats_by_suffix_sort(variants, length, num_batches)
    return _merge_spans(
        partial_spans.union(
            variants.filter("copies > 1").select("key", "start", octet_length("data"))
        )
    )


def _keyed_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([df.schema["key"], *StructType.fromDDL(fields_ddl)])


def _concat_with_offsets(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    return b"".join(texts), np.cumsum([0, *map(len, texts)])


def _compute_anchor_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    def compute_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for segments in iter_anchor_segments(
                *_concat_with_offsets(batch["data"].to_pylist()), length, anchor_length
            ):
                columns = segments._asdict()
                yield pa.record_batch(
                    {"key": batch["key"].take(columns.pop("text")), **columns}
                )

    return texts.mapInArrow(
        compute_segments,
        _keyed_schema(texts, "start long, windows long, anchor long, sightings long"),
    )


def _extract_excerpts(texts: DataFrame, length: int) -> DataFrame:
    """Return one row per segment in ``cuts``, with the bytes covered by its windows."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, row_indices, segments = (
                batch["data"].to_pylist(),
                batch["cuts"].value_parent_indices(),
                batch["cuts"].flatten(),
            )
            locations = (
                values.to_numpy().tolist()
                for values in (
                    row_indices,
                    segments.field("start"),
                    segments.field("windows"),
                )
            )
            excerpts = [
                data[row][start : start + num_windows + length - 1]
                for row, start, num_windows in zip(*locations)
            ]
            columns = {
                name: segments.field(name) for name in ("anchor", "crowded", "start")
            }
            yield pa.record_batch(
                {"key": batch["key"].take(row_indices), **columns, "data": excerpts}
            )

    return texts.mapInArrow(
        extract,
        _keyed_schema(texts, "anchor long, crowded boolean, start long, data binary"),
    )


def _find_repeats_by_suffix_sort(
    excerpts: DataFrame, length: int, num_batches: int
) -> DataFrame:
    """Radix-sort the suffixes in each batch of buckets and return one row per run of repeated windows."""

    def find_batch_repeats(batch: pa.Table) -> pa.Table:
        variants = batch["data"].combine_chunks().dictionary_encode()
        variant_indices = variants.indices.to_numpy()
        data, offsets = _concat_with_offsets(variants.dictionary.to_pylist())
        window_counts = np.diff(offsets) - length + 1
        suffixes = concat_ranges(offsets[:-1], window_counts)
        is_repeated = np.zeros(len(data), np.int8)
        is_repeated[find_repeated_suffixes(data, suffixes, length)] = 1
        is_repeated[
            suffixes[np.repeat(np.bincount(variant_indices) > 1, window_counts)]
        ] = 1

        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=np.int8(0))).reshape(-1, 2).T
        )
        run_offsets = starts.searchsorted(offsets)
        run_counts = np.diff(run_offsets)[variant_indices]
        row_indices = np.repeat(np.arange(batch.num_rows), run_counts)
        run_indices = concat_ranges(run_offsets[variant_indices], run_counts)
        shift = (batch["start"].to_numpy() - offsets[variant_indices])[row_indices]
        ends = stops[run_indices] + shift + length - 1
        return pa.table(
            {
                "key": batch["key"].take(row_indices),
                "start": starts[run_indices] + shift,
                "end": ends,
            }
        )

    batched_excerpts = excerpts.select(
        pmod("anchor", lit(num_batches)).alias("lot"), "key", "start", "data"
    )
    return batched_excerpts.groupBy("lot").applyInArrow(
        find_batch_repeats, _keyed_schema(excerpts, "start long, end long")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per key, sorting starts and ends independently to find the gaps."""
    boundary_aggs = [
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    ]
    boundaries = spans.distinct().groupBy("key").agg(*boundary_aggs)
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    return boundaries.select(
        "key", arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            text_spans and remove_from_text(text, text_spans)
            for text, text_spans in pairs
        ],
        pa.binary(),
    )
