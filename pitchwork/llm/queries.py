"""Queries that run the corpus operators with production settings over full tables in a data directory."""

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    get,
    length,
    octet_length,
    sha2,
)

from pitchwork.llm import (
    embedding_dedup,
    html_extraction,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    quality,
    substring_dedup,
    top_k_search,
    toxicity,
)
from pitchwork.llm.labelled import Sample, is_held_out, sample_by_class
from pitchwork.llm.rows import word_count
from pitchwork.llm.storage import materialize
from pitchwork.operators.skew import spread
from pitchwork.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_STRIDE = 20
NEIGHBOURS = 20
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def default_curriculum(sources: Iterable[str | None]) -> mixing.Curriculum:
    """Build a curriculum whose source weights diverge as training progresses.

    Average weights cycle through 1, 2, 3 over the sources in code point order, with null last.
    """
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    weights = {
        source: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)]
        for i, source in enumerate(sorted_sources)
    }
    return mixing.Curriculum.sharpening(weights)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def training_sample(docs: DataFrame, data_dir: str, label_col: str) -> Sample:
    """Sample training examples from ``docs`` using the labels in ``data_dir``, excluding the 25% holdout set."""
    return sample_by_class(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
        label_col,
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training mix, ordered by first position."""
    docs = spread(read_table(spark, data_dir, "documents"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = mixing.plan_mix(
        doc_sizes, default_curriculum(mixing.get_distinct_sources(doc_sizes))
    )
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's placement and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_chunk(
        docs, tokenizer_path(tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return packing.place_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine similarity >= 0.9), connected component and deduplication keep flag."""
    components = embedding_dedup.link_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return jaccard_join.jaccard_groups(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search.search_top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's removal counts and remaining-text digest."""
    cleaned = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(training_sample(docs, data_dir, "quality"))
    return _classify_scores(quality.score_quality(docs, model), QUALITY_THRESHOLD)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    classifier = html_extraction.default_block_classifier(spark)
    extracted = html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), classifier
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label at a threshold of 0.3."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(training_sample(docs, data_dir, "toxic"))
    return _classify_scores(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans across the corpus, keeping the first occurrence."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def _classify_scores(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
