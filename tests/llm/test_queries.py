"""Test the named queries and the pipeline against sample and empty tables."""

import hashlib
import html
import math
import random
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitchwork.llm import queries, queries_sql, toxicity
from pitchwork.llm.labelled import is_held_out
from tests.llm import brute_force, made_up
from tests.support import assert_matches_sql, assert_same_rows

SQL_BY_QUERY = {
    queries.curriculum_mix: queries_sql.SOURCE_TARGETS_SQL,
    queries.embedding_duplicates: queries_sql.COSINE_GROUPS_SQL,
    queries.shingle_duplicates: queries_sql.JACCARD_GROUPS_SQL,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.packed_pieces,
    queries.repeated_substrings,
    queries.main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
)


def read_table_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def f1(confusion_matrix: Counter) -> float:
    """Compute the F1 score from counts of (label, prediction) pairs."""
    return (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run all queries concurrently, since a single query on small tables leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            query: pool.submit(query, spark, sample_dir)
            for query in (*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL)
        }
    return lambda query: futures[query].result()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, sample_dir, query):
    assert_matches_sql(
        results(query).drop("taken", "source", "positions"),
        SQL_BY_QUERY[query],
        sample_dir,
    )


def test_pieces_match_tokenizer_and_are_packed_near_optimally(results, sample_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected += [
            (doc["doc_id"], i, i * 4096, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    rows = results(queries.packed_pieces).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        len({row.sequence_id for row in rows})
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_substring_digests_match_brute_force(results, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs,
            brute_force.remove_repeated_substrings([doc["text"] for doc in docs], 400),
        )
        for size in [len(doc["text"].encode())]
    ]
    assert_same_rows(results(queries.repeated_substrings), expected)


def test_main_texts_extracts_article_content(results, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(results(queries.main_texts), expected)


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_classifier_meets_min_f1_on_held_out_documents(
    spark, data_root, query, label, least_f1
):
    labels = {
        row["doc_id"]: row[label]
        for row in read_table_rows(data_root / "sf0.1", "labels")
    }
    rows = query(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert f1(confusion_matrix) >= least_f1


def test_toxicity_model_generalizes_from_small_training_set(
    spark, data_root, sample_dir
):
    sample_docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = toxicity.fit_toxicity(
        queries.training_sample(sample_docs, sample_dir, "toxic")
    )
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs.join(labels.filter(is_held_out()), "doc_id"), model
    )
    assert (
        f1(
            Counter(
                (row.toxic, row.score >= queries.TOXICITY_THRESHOLD)
                for row in scored.collect()
            )
        )
        >= 0.9
    )


def test_training_sample_excludes_held_out_documents(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, labels=[(i, 0, i % 2) for i in range(40)])
    sample = queries.training_sample(
        made_up.documents(spark, [(i, str(i)) for i in range(40)]), data_dir, "toxic"
    )
    assert sorted(map(int, sample.texts)) == [
        i for i in range(40) if zlib.crc32(str(i).encode()) % 4 != 2
    ]


def test_empty_tables_return_empty_results_with_same_schema(spark, results, tmp_path):
    data_dir = made_up.write_tables(tmp_path)
    query_fns = (corpus_pipeline.run, *SQL_BY_QUERY, *QUERIES_WITHOUT_SQL)
    with ThreadPoolExecutor(max_workers=5) as pool:
        empty_results = dict(
            zip(query_fns, pool.map(lambda query: query(spark, data_dir), query_fns))
        )
    assert [result.count() for result in empty_results.values()] == [0] * len(query_fns)
    assert all(
        empty_results[query].dtypes == results(query).dtypes for query in query_fns[1:]
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, many_tasks):
    rng = random.Random(0)
    texts = [
        "\n".join(made_up.make_random_text(rng, 40) for _ in range(4))
        for _ in range(80)
    ]
    # The insults are synthetic test data.
    texts[:25] = [f"{text} you vermin filth" for text in texts[:25]]
    texts += [
        texts[30],
        f"own line\n{texts[31]}",
        texts[32].replace("\n", " ") + " too",
    ]
    texts += [None, "", made_up.make_random_text(rng, 3000)]
    docs = [
        (i, text, [None, "web", "web"][i % 3], "xx", text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    docs += [docs[40], (None, "no id at all", None, None, None)]
    data_dir = made_up.write_tables(
        tmp_path, documents=docs, labels=[(i, 1, int(i < 25)) for i in range(5, 70)]
    )

    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    extra_columns = [*made_up.COLLIDING_COLUMNS, "score", "size", "n_lines"]
    df = df.selectExpr("*", *(f"'extra' AS {name}" for name in extra_columns))
    expected_dtypes, stage_rows = df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == expected_dtypes
        stage(spark, df, data_dir).write.parquet(f"{tmp_path}/{name}")
        df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_rows[name] = df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_rows.items()
        if name != "packing"
    }
    assert id_counts["toxicity"] == Counter([*range(25, 86), 40, None])
    assert id_counts["toxicity"] - id_counts["line_dedup"] == {80: 1}
    assert [
        (row.text, row.n_chars) for row in stage_rows["line_dedup"] if row.doc_id == 81
    ] == [("own line", 8)]
    assert id_counts["line_dedup"] - id_counts["jaccard_join"] == {82: 1, 40: 1}
    assert (
        set(id_counts["mixing"]) < set(id_counts["jaccard_join"])
        and max(id_counts["mixing"].values()) == 3
    )
    assert made_up.extra_columns_preserved(stage_rows["mixing"]) and {
        row.score + row.size for row in stage_rows["mixing"]
    } == {"extraextra"}
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected_token_count = sum(
        len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        for row in stage_rows["mixing"]
    )
    assert sum(row.n_tokens for row in stage_rows["packing"]) == expected_token_count
    assert all(
        len(row.token_ids) == 4 * row.n_tokens <= 4 * 4096
        for row in stage_rows["packing"]
    )
