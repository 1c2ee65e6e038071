"""Tests for HTML main-text extraction. All pages are synthetic, and some are intentionally malformed."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchwork.llm.decision_tree import Split, fit_tree
from pitchwork.llm.html_blocks import extract_text_blocks
from pitchwork.llm.html_extraction import default_block_classifier, extract_main_text
from pitchwork.llm.page_layouts import generate_labelled_pages
from tests.llm import made_up

ARTICLE_TEXT = " ".join(
    ["The river rose again in the night and the village moved its boats uphill."] * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'

PAGES = {
    f"""<html><head><title>Tab</title><style>p {{}}</style><script>let a = "</p>";</script></head>
        <body class="has-sidebar"><div id="cookieBar">We use cookies to make this site better for you.</div>
        <header><h1>The Daily Site</h1><nav>{MENU}</nav></header>
        <main><article><header><h1>Flood &amp; after</h1></header><p>{ARTICLE_TEXT}<p>Short.<!-- note -->
        <div class="ad-slot">Buy boats now</div><p>Caf&#233;  <b>own</b>ers\n agree.<br>So do <a href="/x">we</a>.</p>
        <form><label>Your mail</label><button>Send</button></form><footer>Filed under weather</footer></article>
        <section id="comments"><article><p>{ARTICLE_TEXT} I was there.</p></article></section></main>
        <aside><p>{ARTICLE_TEXT} Elsewhere.</p></aside><footer>&copy; The Daily Site</footer>""": (
        f"Flood & after\n{ARTICLE_TEXT}\nShort.\nCafé owners agree. So do we."
    ),
    f"""<div class="top-menu">{MENU}</div><div class="entry"><h2>Title</h2><p>{ARTICLE_TEXT}</p><ul><li>One<li>Two</ul></div>
        <div class="sidebar"><p>{ARTICLE_TEXT} Aside.</p></div><div class="site-footer">All rights reserved</div>""": (
        f"Title\n{ARTICLE_TEXT}\nOne\nTwo"
    ),
    f"<div>{MENU}</div><div><h1>A plain old page</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT} More.</p></div><div>{MENU}</div>": (
        f"A plain old page\n{ARTICLE_TEXT}\n{ARTICLE_TEXT} More."
    ),
    f"<form><nav>{MENU}</nav><article><p>{ARTICLE_TEXT}</p><p hidden>Unseen</p></article></form>": ARTICLE_TEXT,
    "<article>" + "<div><p>line</p>" * 20_000: "\n".join(["line"] * 20_000),
    "</p><![bogus[ x ]]><article>Cut <i>off": "Cut off",
    f"<nav>{MENU}</nav><article></article><footer>Nothing but a footer on this page</footer>": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return default_block_classifier(spark)


def test_extracts_main_text_from_pages_unlike_training_data(spark, tree):
    rows = [(None, None, html) for html in [*PAGES, None]]
    pages_df = made_up.make_df(spark, made_up.TABLE_SCHEMAS["pages"], rows).selectExpr(
        "*", "1 AS text"
    )
    actual = extract_main_text(pages_df, tree).collect()
    assert {row.html: row.text for row in actual} == PAGES
    assert len(actual) == len(rows) and made_up.extra_columns_preserved(actual)


def test_block_classifier_has_high_precision_and_recall_on_held_out_layouts(
    spark, tree
):
    rows = extract_main_text(
        spark.createDataFrame(list(generate_labelled_pages(120, seed=1))), tree
    ).collect()
    actual, expected = (
        {line for row in rows for line in row[name].split("\n")}
        for name in ("text", "main_text")
    )
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_blocks_report_word_count_and_link_density():
    blocks = extract_text_blocks(
        '<p>ab <a href="/">cd ef</a> gh</p>loose<hr><a name="top">anchor</a>'
    )
    assert [block[:3] for block in blocks] == [
        ("ab cd ef gh", 4, 0.5),
        ("loose", 1, 0),
        ("anchor", 1, 0),
    ]


HTML_FRAGMENTS = [
    *"<>&#;/![]-=\"' x9\0",
    "<p",
    "</p>",
    "<a href",
    "<script>",
    "<![",
    "<?",
    "&#" + "9" * 5000,
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_handles_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_text_blocks("".join(fragments))
    )


def test_decision_tree_recovers_labelling_rule():
    features = pd.DataFrame(
        {
            "noise": np.arange(100) % 3,
            "a": np.arange(100) // 10,
            "b": np.arange(100) % 10,
        }
    )
    labels = ((features["a"] > 6) & (features["b"] <= 4)).to_numpy()
    assert fit_tree(features, labels) == Split(
        "a", 6.5, False, Split("b", 4.5, True, False)
    )
