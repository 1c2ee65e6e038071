"""Line-level deduplication over sliding windows, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    lit,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
)

from pitchwork.errors import require_columns, require_integer
from pitchwork.llm.rows import (
    WORD_PATTERN,
    digest,
    evaluate_once,
    row_key,
    with_lookup_columns,
)
from pitchwork.llm.storage import materialize, workspace


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every span of ``window`` consecutive lines that already occurred earlier in the corpus.

    Lines are split on ``\\n`` and compared exactly. The corpus is ordered by id, then by line number, so duplicates
    within a document are removed too. Windows overlap and are computed on the original text, before any removal.

    Returns every row with its text cleaned, adding or replacing ``n_lines`` (before cleaning) and
    ``n_removed_lines``. Texts with fewer than ``window`` lines are unchanged; a null text stays null and has no lines;
    a text with all lines removed becomes empty. All-blank windows never count as duplicates. Null ids sort
    first, texts that share an id are ordered by hash, and rows with the same id and text get the same result.

    Only digests are shuffled to find duplicates, and map-side aggregation first reduces them to one row per distinct
    window. The texts are shuffled at most once, to join them with the line numbers to remove.
    """
    require_columns(docs, [id_col, text_col])
    require_integer("window", window)
    key = row_key(id_col, text_col)
    lines = split(text_col, "\n")
    position = struct("key", "start")

    with workspace(docs.sparkSession) as store:
        window_hashes = store(
            docs.select(
                key.alias("key"),
                evaluate_once(
                    lines, lambda doc_lines: _hash_line_windows(doc_lines, window)
                ).alias("runs"),
            )
            .select("key", posexplode_outer("runs").alias("start", "run"))
            .filter(col("run").isNotNull())
        )
        repeated_hashes = store(
            window_hashes.groupBy("run")
            .agg(F.min(position).alias("first"), count("*").alias("times"))
            .filter("times > 1")
        )
        duplicates = window_hashes.join(repeated_hashes, "run").filter(
            position != col("first")
        )
        line_ranges = transform(
            collect_set("start"), lambda start: sequence(start, start + (window - 1))
        )
        removals = materialize(
            duplicates.groupBy("key").agg(
                array_distinct(flatten(line_ranges)).alias("covered")
            )
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        cleaned_text = evaluate_once(
            lines, lambda doc_lines: _remove_lines(doc_lines, removal["covered"])
        )
        return {
            text_col: when(removal.isNull(), col(text_col)).otherwise(cleaned_text),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_removed_lines": coalesce(array_size(removal["covered"]), lit(0)).cast(
                "long"
            ),
        }

    return with_lookup_columns(docs, key, removals, build_output_columns)


def _hash_line_windows(lines: Column, window: int) -> Column:
    """Return the digest of the window starting at each line, with null for all-blank windows."""

    def hash_window(start: Column) -> Column:
        window_text = concat_ws(
            "\n", *(lines[start + offset] for offset in range(window))
        )
        return evaluate_once(
            window_text, lambda text: when(text.rlike(WORD_PATTERN), digest(text))
        )

    last_start = array_size(lines) - window
    return when(last_start >= 0, transform(sequence(lit(0), last_start), hash_window))


def _remove_lines(lines: Column, indices_to_remove: Column) -> Column:
    indices_to_keep = array_except(
        sequence(lit(0), array_size(lines) - 1), indices_to_remove
    )
    return array_join(transform(indices_to_keep, lambda index: lines[index]), "\n")
