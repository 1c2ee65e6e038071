import random

from pitchwork.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows


def test_removes_repeated_line_spans_and_handles_edge_cases(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", 4, 0),
        (2, "x\na\nb\nc\nd\ny", "x\ny", 6, 4),
        (3, "b\nc\nd", "", 3, 3),
        (4, "a\nb", "a\nb", 2, 0),
        (5, "p\nq\nr\np\nq\nr\ns", "p\nq\nr\ns", 7, 3),
        (6, "\n\n\n \n\n\n", "\n\n\n \n\n\n", 7, 0),
        (7, None, None, 0, 0),
        (8, "", "", 1, 0),
        (9, "k\nl\nm", "k\nl\nm", 3, 0),
        (9, "k\nl\nm", "k\nl\nm", 3, 0),
        (None, "u\nv\nw", "u\nv\nw", 3, 0),
        (0, "u\nv\nw\nA\nb\nc", "A\nb\nc", 6, 3),
    ]
    docs = made_up.documents(spark, [case[:2] for case in cases]).selectExpr(
        "*", "'stale' AS n_lines"
    )
    rows = remove_repeated_lines(docs).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in rows]
    assert_same_rows(actual, [(case[0], *case[2:]) for case in cases])
    assert made_up.extra_columns_preserved(rows)


def test_random_and_very_long_texts_match_brute_force(spark, many_tasks):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["a", "b", "c", "é", "", "a b"], k=rng.randint(0, 12)))
        for _ in range(120)
    ]
    texts.append("\n".join(str(rng.randrange(40)) for _ in range(50_000)))
    cleaned = remove_repeated_lines(made_up.documents(spark, list(enumerate(texts))))
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(brute_force.deduplicate_lines(texts))
    ]
    assert_same_rows(cleaned.select("doc_id", "text", "n_removed_lines"), expected)
