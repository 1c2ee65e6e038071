"""Parse an HTML page into a flat list of text blocks."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, void elements (no end tag), and elements whose content is not rendered as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Heading prominence, from 6 for h1 down to 1 for h6. Non-heading text has 0.
HEADINGS = {f"h{level}": 7 - level for level in range(1, 7)}

# Elements whose end tag is optional before a sibling with the same tag.
SIBLING_TAGS = frozenset("dd dt li p td th tr".split())

# Tag names, ARIA roles and class or id keywords used to classify page regions.
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
ASIDE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alertdialog aside breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation "
    "newsletter notice pagination popup promo recommended related replies reply share sharing social sponsor "
    "sponsored subscribe".split()
)
FRAME_NAMES = frozenset(
    "alert banner copyright form header masthead search side sidebar toolbar widget".split()
)

# A class such as "has-comments" or "tag-social" describes what an element contains, not what it is.
MODIFIER_WORDS = frozenset("category has no tag with".split())

CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Python's int() rejects strings with thousands of digits, and valid code points need fewer than ten.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")


class Zone:
    """Page regions inferred from markup, ordered from least to most likely to contain the main content."""

    ASIDE, FRAME, PLAIN, CONTENT, MAIN, ARTICLE = range(6)


class TextBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    zone: int
    heading: int


class _Element(NamedTuple):
    tag: str
    zone: int
    unseen: bool
    link: bool
    heading: int


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(OVERLONG_REFERENCE.sub("&#65533", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [_Element("", Zone.PLAIN, False, False, 0)]
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0
        self._home = self._open[0]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self.end_block()
            if self._open[-1].tag == "p" or (
                tag in SIBLING_TAGS and self._open[-1].tag == tag
            ):
                self.handle_endtag(self._open[-1].tag)
        if tag not in VOID_TAGS:
            self._open.append(
                _create_child_element(self._open[-1], tag, dict(attributes))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen or (not self._pieces and data.isspace()):
            return
        if not self._pieces or element.zone > self._home.zone:
            self._home = element
        self._pieces.append(data)
        self._linked += len("".join(data.split())) if element.link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The standard library parser may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = self._linked / sum(map(len, words))
            self.blocks.append(
                TextBlock(
                    " ".join(words),
                    len(words),
                    link_density,
                    self._home.zone,
                    self._home.heading,
                )
            )
        self._pieces, self._linked = [], 0


def _create_child_element(parent: _Element, tag: str, attributes: dict) -> _Element:
    tag_and_role = {tag, attributes.get("role")}
    class_words = (
        set()
        if tag in ("html", "body") or not attributes
        else _extract_class_words(attributes)
    )
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        parent.unseen
        or tag in NON_TEXT_TAGS
        or "hidden" in attributes
        or "display:none" in style
    )
    heading = HEADINGS.get(tag, parent.heading)
    in_link = parent.link or (tag == "a" and "href" in attributes)
    return _Element(
        tag,
        _classify_zone(parent.zone, tag_and_role, set() if heading else class_words),
        is_hidden,
        in_link,
        heading,
    )


def _extract_class_words(attributes: dict) -> set[str]:
    identifiers = (
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    )
    word_lists = (
        [word.lower() for word in CLASS_WORD.findall(identifier)]
        for identifier in identifiers
    )
    return {
        word
        for words in word_lists
        if MODIFIER_WORDS.isdisjoint(words)
        for word in words
    }


def _classify_zone(parent_zone: int, tag_and_role: set, class_words: set[str]) -> int:
    """Classify an element from its parent's zone, its tag and role, and its class and id keywords.

    Descendants inherit ``ASIDE`` unless their tag or role is ``main``. A ``FRAME``, such as a form wrapping the whole
    page, can still contain the article.
    """
    if "main" in tag_and_role:
        return max(parent_zone, Zone.MAIN)
    if parent_zone == Zone.ASIDE or not ASIDE_NAMES.isdisjoint(
        tag_and_role | class_words
    ):
        return Zone.ASIDE
    if "article" in tag_and_role:
        return Zone.ARTICLE
    frame_matches = FRAME_NAMES & (tag_and_role | class_words)
    is_article_header = frame_matches == {"header"} and (
        parent_zone == Zone.ARTICLE or not class_words.isdisjoint(ARTICLE_WORDS)
    )
    if frame_matches and not is_article_header:
        return Zone.FRAME
    return (
        Zone.CONTENT
        if parent_zone == Zone.PLAIN and not CONTENT_WORDS.isdisjoint(class_words)
        else parent_zone
    )
