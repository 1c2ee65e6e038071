"""Check query plans for unnecessary movement of wide columns, which results on small tables would not reveal."""

import re

import pytest

from pitchwork.llm.jaccard_join import drop_near_duplicates
from pitchwork.llm.line_dedup import remove_repeated_lines
from pitchwork.llm.mixing import Curriculum, plan_mix
from pitchwork.llm.packing import place_pieces


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        drop_near_duplicates,
        place_pieces,
        lambda docs: plan_mix(docs, Curriculum((0, 1), {})),
    ],
    ids=["lines", "near_duplicates", "packing", "mixing"],
)
def test_plan_shuffles_text_once_and_has_no_python_udfs(spark, capsys, operator):
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "string(id) AS text", "string(id % 2) AS source"
    )
    operator(
        docs.selectExpr("*", "doc_id + 1 AS size", "doc_id + 1 AS length")
    ).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\d\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum(bool(re.search("(text|first)#", columns)) for columns in shuffle_inputs)
        == 1
    ), plan
    assert not re.search("Python|Arrow", plan)
