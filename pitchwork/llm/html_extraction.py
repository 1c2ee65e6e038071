"""Main text extraction from HTML using shallow text block features (Kohlschütter, Fankhauser and Nejdl, 2010)."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    get,
    greatest,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pitchwork.errors import DataError, require_columns
from pitchwork.llm.decision_tree import Tree, tree_to_column, fit_tree
from pitchwork.llm.html_blocks import Zone, extract_text_blocks
from pitchwork.llm.page_layouts import generate_labelled_pages
from pitchwork.llm.rows import decode_utf8, evaluate_once, encode_utf8
from pitchwork.operators.skew import spread
from pitchwork.sources.tables import create_local_table

# The tree is fitted on the driver, so labelled tables with more blocks than this are rejected.
MAX_LABELLED_BLOCKS = 1_000_000
TREE_DEPTH = 10

# Blocks at or above this link density count as navigation rather than prose when computing the page context.
LINK_DENSITY_THRESHOLD = 0.85

BLOCKS_TYPE = "array<struct<text: string, words: int, link_density: double, zone: int, heading: int>>"


def fit_block_classifier(
    labelled_pages: DataFrame, html_col: str = "html", text_col: str = "main_text"
) -> Tree:
    """Fit a decision tree on pages with known main text. A block is positive if it matches a line of that text."""
    require_columns(labelled_pages, [html_col, text_col])

    def build_example(block: Column, features: dict[str, Column]) -> Column:
        is_main = coalesce(
            array_contains(split(text_col, "\n"), block["text"]), lit(False)
        )
        return struct(
            is_main.alias("is_main"),
            *(value.alias(name) for name, value in features.items()),
        )

    table = (
        labelled_pages.select(inline(_map_blocks(html_col, build_example)))
        .limit(MAX_LABELLED_BLOCKS + 1)
        .toArrow()
    )
    if table.num_rows > MAX_LABELLED_BLOCKS:
        raise DataError(
            f"the labelled pages have more than {MAX_LABELLED_BLOCKS} blocks; use fewer pages"
        )
    return fit_tree(
        table.drop_columns("is_main").to_pandas(),
        table["is_main"].to_numpy(),
        TREE_DEPTH,
    )


def default_block_classifier(spark: SparkSession) -> Tree:
    """Fit a block classifier on the common layouts generated by ``page_layouts``."""
    return fit_block_classifier(
        create_local_table(
            spark, generate_labelled_pages(), "html string, main_text string"
        ).coalesce(1)
    )


def extract_main_text(
    pages: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column containing each page's main content blocks, joined by newlines.

    Each page is flattened into blocks. ``tree`` classifies a block using its own and its neighbours' word count and
    link density, whether link blocks separate it from the longest prose block, and its enclosing markup. Scripts,
    styles and hidden elements are skipped. Character references are decoded, and whitespace and ``<br>`` collapse
    to a single space.

    Malformed HTML is parsed on a best-effort basis. Null or empty pages, and pages without main content, produce an
    empty string. Rows are processed independently, so duplicates get the same text and no shuffle is required.
    """
    require_columns(pages, [html_col])
    main_blocks = _map_blocks(
        html_col,
        lambda block, features: when(tree_to_column(tree, features), block["text"]),
    )
    return spread(pages).withColumn("text", array_join(main_blocks, "\n"))


def _map_blocks(
    html_col: str, func: Callable[[Column, dict[str, Column]], Column]
) -> Column:
    """Return an array column with the result of ``func(block, features)`` for each block of a page."""
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_TYPE))

    def parse(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text_blocks(decode_utf8(html)) for html in pages), arrow_type
        )

    def apply_to_blocks(blocks: Column, context: Column) -> Column:
        return transform(
            blocks,
            lambda block, index: func(block, _block_features(blocks, index, context)),
        )

    parsed = arrow_udf(parse, BLOCKS_TYPE)(encode_utf8(html_col))
    return evaluate_once(
        parsed,
        lambda blocks: evaluate_once(
            _page_context(blocks), lambda context: apply_to_blocks(blocks, context)
        ),
    )


def _page_context(blocks: Column) -> Column:
    """Return the highest-ranked zone containing prose and the nearest link blocks around the longest prose block."""
    prose_blocks = F.filter(
        blocks, lambda block: block["link_density"] < LINK_DENSITY_THRESHOLD
    )
    word_counts = transform(
        blocks,
        lambda block: when(
            block["link_density"] < LINK_DENSITY_THRESHOLD, block["words"]
        ),
    )
    link_indices = transform(
        blocks,
        lambda block, index: when(
            block["link_density"] >= LINK_DENSITY_THRESHOLD, index
        ),
    )

    def build_context(longest_index: Column) -> Column:
        return struct(
            greatest(array_max(prose_blocks["zone"]), lit(Zone.FRAME)).alias(
                "best_zone"
            ),
            array_max(
                F.filter(link_indices, lambda index: index < longest_index)
            ).alias("links_before"),
            array_min(
                F.filter(link_indices, lambda index: index > longest_index)
            ).alias("links_after"),
        )

    return evaluate_once(
        array_position(word_counts, array_max(word_counts)) - 1, build_context
    )


def _block_features(
    blocks: Column, index: Column, context: Column
) -> dict[str, Column]:
    """Build the features of one block. A missing neighbour defaults to 0 words and a link density of 1."""
    block = blocks[index]
    features = {"words": block["words"], "link_density": block["link_density"]}
    for side, neighbour in ("previous", get(blocks, index - 1)), (
        "next",
        get(blocks, index + 1),
    ):
        features[f"{side}_words"] = coalesce(neighbour["words"], lit(0))
        features[f"{side}_link_density"] = coalesce(neighbour["link_density"], lit(1.0))
    features["beyond_links"] = when(
        (index < context["links_before"]) | (index > context["links_after"]), 1
    ).otherwise(0)
    features["zones_above"] = context["best_zone"] - block["zone"]
    return features | {"zone": block["zone"], "heading": block["heading"]}
