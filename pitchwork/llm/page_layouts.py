"""A small synthetic training set for the default block classifier.

Pages are random combinations of common, hand-labelled web page components. The classifier uses only structural
features, so the words are placeholders, numbered to make each block's text unique.
"""

import itertools
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

DEFAULT_PAGE_COUNT = 450


class PagePart(NamedTuple):
    """A content template with the tag and CSS class that may wrap it. ``{2-5}`` expands to two to five words."""

    tag: str
    css_class: str
    content: str


LINK = '<a href="/">{1-2}</a>'
TEASER = '<li><a href="/">{4-9}</a></li>'
MENU = PagePart("nav", "menu", "<ul>" + f"<li>{LINK}</li>" * 4 + "</ul>")

LEADING_BOILERPLATE = (
    PagePart("div", "cookie-notice", "<p>{8-25} " + LINK + "</p>"),
    PagePart("header", "site-header", f"<div>{LINK}</div><div>{{2-7}}</div>"),
    MENU,
    PagePart("form", "search", "<label>{1-3}</label><input>"),
    PagePart("div", "ad", "{2-14}"),
    PagePart("nav", "breadcrumbs", " / ".join([LINK] * 3)),
)
TRAILING_BOILERPLATE = (
    MENU,
    PagePart("div", "share", " ".join([LINK] * 3)),
    PagePart("section", "related", "<h3>{1-3}</h3><ul>" + TEASER * 3 + "</ul>"),
    PagePart(
        "section",
        "comments",
        "<h3>{1-2}</h3>"
        + f"<div>{LINK} {{1-3}}</div><p>{{4-45}}</p><div>{LINK}</div>" * 2,
    ),
    PagePart("form", "newsletter", "<p>{4-12}</p><label>{1-2}</label><input>"),
    PagePart(
        "aside", "sidebar", "<h4>{1-3}</h4><p>{5-25}</p><ul>" + TEASER * 2 + "</ul>"
    ),
    PagePart(
        "footer", "footer", "<div>" + " | ".join([LINK] * 4) + "</div><p>{3-15}</p>"
    ),
)
INLINE_BOILERPLATE = (
    PagePart("div", "advert", "{2-20}"),
    PagePart("aside", "related", "<p>{1-2}: " + '<a href="/">{6-12}</a></p>'),
)

# Boilerplate that only markup can distinguish from an article, so it is omitted from pages without semantic markup.
HARD_NEGATIVES = (
    PagePart("header", "masthead", "<h1>{2-5}</h1>"),
    PagePart("aside", "sidebar", "<h2>{2-8}</h2><p>{25-140}</p>"),
    PagePart("section", "comments", "<p>{25-140}</p>"),
)

# Probability of including each part on a page with semantic markup. Some pages contain only the article.
BOILERPLATE_RATES = (0.0, 0.3, 0.6, 0.6)

TITLES = {
    "<h1>{2-12}</h1>": 6,
    "<h2>{2-12}</h2>": 1,
    '<h1><a href="/">{2-12}</a></h1>': 1,
    "": 2,
}
PARAGRAPH = "<p>{25-140}</p>"

# Article body templates and their sampling weights.
PASSAGES = {
    PARAGRAPH: 10,
    "<p>{1-24}</p>": 4,
    "<p>{1-3}</p>" * 3: 1,
    "<p>{3-40} " + LINK + " {3-40}</p>": 4,
    '<p>{2-6} <a href="/">{2-8}</a></p>': 2,
    "<h2>{1-7}</h2>" + PARAGRAPH: 2,
    "<h3>{1-5}</h3>" + PARAGRAPH: 1,
    "<ul>" + "<li>{2-14}</li>" * 3 + "</ul>": 2,
    "<blockquote>{8-40}</blockquote>": 2,
}

# Pairs of (main text wrapper, boilerplate markup style). Pages without semantic markup are the hardest to classify.
STYLES = (
    ("<article>{}</article>", "element"),
    ("<main><div>{3-12}</div><article>{}</article><p>{5-40}</p></main>", "nothing"),
    ("<main>{}<ul>" + TEASER + "</ul></main>", "element"),
    ('<div class="post">{}<div>' + LINK + "</div></div>", "class"),
    ("<div>{}</div>", "class"),
    *[("<div>{}</div>", "nothing")] * 4,
)


def generate_labelled_pages(
    count: int = DEFAULT_PAGE_COUNT, seed: int = 0
) -> Iterator[dict[str, str]]:
    """Yield rows with ``html`` and ``main_text``, the page's main content blocks joined by newlines."""
    rng = random.Random(seed)
    counter = itertools.count()

    def fill_template(template: str) -> str:
        def generate_words(match: re.Match) -> str:
            return " ".join(
                [
                    f"w{next(counter)}",
                    *["word"] * (rng.randint(int(match[1]), int(match[2])) - 1),
                ]
            )

        return re.sub(r"\{(\d+)-(\d+)\}", generate_words, template)

    def sample_parts(
        parts: tuple[PagePart, ...], markup: str, probability: float
    ) -> str:
        return "".join(
            fill_template(_render_part(part, markup))
            for part in parts
            if rng.random() < probability
        )

    for wrapper, markup in itertools.islice(itertools.cycle(STYLES), count):
        templates = rng.choices(
            list(PASSAGES), list(PASSAGES.values()), k=rng.randint(1, 9)
        )
        passages = [
            fill_template(template)
            for template in rng.choices(list(TITLES), list(TITLES.values())) + templates
        ]
        body = "".join(
            passage
            + sample_parts(
                INLINE_BOILERPLATE, markup, 0 if markup == "nothing" else 0.05
            )
            for passage in passages
        )
        blocks = re.split(r"<[^>]*>", re.sub(r"</?a\b[^>]*>", "", "".join(passages)))
        rate = 0.6 if markup == "nothing" else rng.choice(BOILERPLATE_RATES)
        prefix, suffix = (
            sample_parts(HARD_NEGATIVES, markup, 0 if markup == "nothing" else rate)
            for _ in range(2)
        )
        content = (
            sample_parts(LEADING_BOILERPLATE, markup, rate)
            + fill_template(wrapper).format(body)
            + sample_parts(TRAILING_BOILERPLATE, markup, rate)
        )
        yield {
            "html": prefix + content + suffix,
            "main_text": "\n".join(filter(None, blocks)),
        }


def _render_part(part: PagePart, markup: str) -> str:
    tag = part.tag if markup == "element" else "div"
    class_attr = "" if markup == "nothing" else f' class="{part.css_class}"'
    return f"<{tag}{class_attr}>{part.content}</{tag}>"
