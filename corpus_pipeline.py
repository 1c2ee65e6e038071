"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. Each stage's output is written to Parquet and read back as the next stage's ``docs``, so losing an
executor recomputes at most part of one stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    input_file_name,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from pitchwork.llm import jaccard_join, line_dedup, mixing, packing, queries, toxicity
from pitchwork.llm.rows import WORD_PATTERN, word_count
from pitchwork.llm.storage import materialize, workspace
from pitchwork.sources.tables import read_table

# Number of consecutive curriculum phases, each of which is packed separately.
CURRICULUM_PHASES = 4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels and drop the documents it flags. Null and empty texts are scored too."""
    model = toxicity.fit_toxicity(queries.training_sample(docs, sf_dir, "toxic"))
    scored = toxicity.score_toxicity(_nest_documents(docs, "text"), model)
    return scored.filter(col("score") < queries.TOXICITY_THRESHOLD).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents that lose all their words."""
    cleaned = line_dedup.remove_repeated_lines(_nest_documents(docs, "doc_id", "text"))
    changed = col("n_removed_lines") > 0
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(changed, length("text")).otherwise(columns["n_chars"])
    remaining = cleaned.filter(~changed | col("text").rlike(WORD_PATTERN))
    return remaining.select(*(value.alias(name) for name, value in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Documents with no words are not clustered."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, then sort into training order."""
    sized_docs = _nest_documents(
        docs, "doc_id", "source", word_count("text").alias("size")
    )
    plan = mixing.plan_mix(
        sized_docs, queries.default_curriculum(mixing.get_distinct_sources(docs))
    )
    return mixing.training_order(plan).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4096 token IDs, one per row. Sequence IDs increase with curriculum phase."""
    docs_with_phase = docs.select(
        "doc_id", "text", _curriculum_phase(docs).alias("phase")
    )
    chunks = packing.tokenize_and_chunk(
        docs_with_phase,
        queries.tokenizer_path(),
        queries.END_OF_DOCUMENT_ID,
        keep=["doc_id", "phase"],
    )
    return packing.assemble_sequences(packing.place_pieces(chunks, phase_col="phase"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is retained in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _nest_documents(docs: DataFrame, *input_cols: str | Column) -> DataFrame:
    """Select ``input_cols`` and nest the full row in a ``document`` struct to avoid collisions with operator output."""
    return docs.select(*input_cols, struct("*").alias("document"))


def _curriculum_phase(docs: DataFrame) -> Column:
    """Derive the phase from the part-file index, which follows the table's sort order. Rows without one get phase 0."""
    file_index = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    num_files = (
        docs.select(file_index.alias("number")).agg(F.max("number")).first()[0] or 0
    ) + 1
    return coalesce(floor(file_index * CURRICULUM_PHASES / num_files), lit(0))
