"""Sampling of labelled training examples, and scoring of a corpus with a fitted classifier."""

import math
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from pitchwork.errors import require_columns, require_integer
from pitchwork.llm.rows import decode_utf8, encode_utf8
from pitchwork.llm.storage import workspace
from pitchwork.operators.skew import spread

# Models are fitted on the driver, so the training data is capped per class.
MAX_CLASS_ROWS = 3000
MAX_CLASS_BYTES = 16 * 1024**2

FOLDS = 4
HELD_OUT_FOLD = 2


class Sample(NamedTuple):
    """Texts with 0/1 labels. ``prior_shift`` corrects sample log-odds to the class prior of all labelled rows."""

    texts: list[str]
    labels: np.ndarray
    prior_shift: float = 0.0


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the 25% test split. Rows with a null id are never held out."""
    return coalesce(
        crc32(col(id_col).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD,
        lit(False),
    )


def sample_by_class(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_class_rows: int = MAX_CLASS_ROWS,
    max_class_bytes: int = MAX_CLASS_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Sample:
    """Deterministically sample whole texts, up to ``max_class_rows`` rows and ``max_class_bytes`` bytes per class.

    Stratified sampling keeps a rare class well represented. Labels other than 0 and 1 are ignored, as are labels with
    a null or unmatched id. Null texts are treated as empty. Examples are deduplicated on label and text.
    """
    require_columns(docs, [id_col, text_col])
    require_columns(labels, [id_col, label_col])
    require_integer("max_class_rows", max_class_rows)
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).try_cast("double").alias("label")
    )
    texts = docs.select(col(id_col).alias("id"), encode_utf8(text_col).alias("text"))

    with workspace(docs.sparkSession) as store:
        doc_labels = store(
            doc_labels.filter("label IN (0, 1)").join(texts, "id", "left_semi")
        )
        class_counts = dict(map(tuple, doc_labels.groupBy("label").count().collect()))
        sampled_labels = [
            doc_labels.filter(f"label = {label}")
            .orderBy(xxhash64("id"))
            .limit(max_class_rows)
            for label in (0, 1)
        ]
        examples = texts.join(
            broadcast(sampled_labels[0].union(sampled_labels[1])), "id"
        ).select("label", "text")
        examples = examples.filter(octet_length("text") <= max_class_bytes).distinct()
        examples = store(examples.withColumn("lot", xxhash64("label", "text")))
        class_samples = [
            _take_within_limits(
                examples.filter(f"label = {label}"), max_class_rows, max_class_bytes
            )
            for label in (0, 1)
        ]
        table = class_samples[0].union(class_samples[1]).toArrow().sort_by("lot")

    classes = table["label"].to_numpy().astype(np.int64)
    sampling_rates = [
        (np.sum(classes == label) + 1) / (class_counts.get(label, 0) + 1)
        for label in (0, 1)
    ]
    return Sample(
        [decode_utf8(text) for text in table["text"]],
        classes,
        math.log(sampling_rates[0] / sampling_rates[1]),
    )


def _take_within_limits(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Take examples in ascending order of their ``lot`` hash, up to ``max_rows`` rows and ``max_bytes`` bytes."""
    candidates = (
        examples.select("lot", octet_length("text").alias("bytes"))
        .orderBy("lot")
        .take(max_rows)
    )
    hashes = [
        row.lot
        for row, total in zip(candidates, accumulate(row.bytes for row in candidates))
        if total <= max_bytes
    ]
    return examples.filter(col("lot") <= max(hashes, default=None))


def with_score(
    docs: DataFrame, log_odds: Callable[[str], float], text_col: str
) -> DataFrame:
    """Add or replace ``score``: the ``log_odds`` of the full text, converted to a probability."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            logistic(
                np.array([log_odds(decode_utf8(text)) for text in texts], np.float64)
            )
        )

    # Mark the UDF nondeterministic, or a filter on the score makes Spark evaluate it twice.
    score_udf = arrow_udf(score_batch, "double").asNondeterministic()
    return spread(docs).withColumn("score", score_udf(encode_utf8(text_col)))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
