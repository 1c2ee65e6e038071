"""Synthetic test corpora: random words with injected duplicates and edge-case rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
TABLE_SCHEMAS = {
    "documents": pa.schema(
        [*DOCUMENTS_SCHEMA, ("lang", pa.string()), ("n_chars", pa.int64())]
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = "key match row cell earlier before rank phase slot id data node start bucket document label".split()


def make_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioubdgklmé", k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = make_random_text(
            rng, rng.randint(len(words) < 2, 1)
        ).split()
    return " ".join(words)


def make_df(spark, schema: pa.Schema, rows: list[tuple]):
    """Build a multi-partition DataFrame with extra columns to expose name collisions. Rows may omit trailing values."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [f"'extra' AS {name}" for name in COLLIDING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .selectExpr("*", *extra_columns, "map(1, 2) AS `odd.name`")
    )


def documents(spark, rows: list[tuple]):
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def embeddings(spark, rows: list[tuple]):
    return make_df(spark, TABLE_SCHEMAS["embeddings"], rows)


def extra_columns_preserved(rows, replaced=()) -> bool:
    return all(
        row[name] == "extra"
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in replaced
    )


def write_tables(data_dir, **tables: list[tuple]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
