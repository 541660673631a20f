"""Parse an HTML page into text blocks and compute numeric features for each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "is_prose",
    "in_furniture",
    "in_article",
    "page_has_article",
    "in_core",
    "core_is_delimited",
)

# Count at least one word per this many bytes, to handle languages written without spaces.
BYTES_PER_WORD = 12

# HTML tags grouped by how they affect text extraction.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea "
    "title video".split()
)
PROSE_TAGS = {"p", "blockquote", "pre"}
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
CLOSED_BY_SIBLING = {"a", "dd", "dt", "li", "td", "th"}

# Keywords in tags, roles and class names that indicate boilerplate.
ADVERT_WORDS = set("ad ads advert advertisement adverts sponsor sponsored".split())
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer form gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply search share side sidebar signup social subscribe toolbar widget".split()
)
ARTICLE_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story"}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-sidebar or tag-social describe an element's contents or topic, not its role.
QUALIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its region flags and word counts.

    ``furniture`` flags boilerplate and ``core`` flags the main content. ``words`` counts non-link
    words in the whole subtree; ``own_words`` counts only those in the element's own paragraphs.
    ``claim`` scores the evidence that it contains the article: 2 for a headline or ``<main>``,
    1 for a weaker signal.
    """

    tag: str
    parent: Element | None
    hidden: bool = False
    furniture: bool = False
    article: bool = False
    core: bool = False
    claim: int = 0
    words: int = 0
    own_words: int = 0


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: Element


def parse_blocks(html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the text and `FEATURES` of each block, in document order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a
    space, and two in a row end the block.
    """
    parser = _BlockParser()
    parser.feed(OVERLONG_REFERENCE.sub("�", html))
    parser.close()
    blocks = parser.blocks
    _mark_boilerplate(parser.elements, blocks)
    is_delimited = _mark_main_content(parser.elements, blocks)
    has_article = any(
        block.element.article and not block.element.furniture for block in blocks
    )
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    features = [
        (
            *(*current, *previous, *following),
            *(HEADING_LEVELS.get(element.tag, 0), element.tag in PROSE_TAGS),
            *(
                element.furniture,
                element.article,
                has_article,
                element.core,
                is_delimited,
            ),
        )
        for (*_, element), previous, current, following in zip(
            blocks, stats, stats[1:], stats[2:]
        )
    ]
    return [block.text for block in blocks], features


class _BlockParser(HTMLParser):
    """Splits text into blocks at non-inline tags, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._container: Element | None = None
        self._linked_chars, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
            return
        if tag not in INLINE_TAGS:
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            self._close("p")
        if tag in CLOSED_BY_SIBLING and self._open[-1].tag == tag:
            self._close(tag)
        if tag in ("article", "main") and self._open[-1].tag in ("header", "nav"):
            self._close(self._open[-1].tag)
        self.elements.append(_build_element(tag, dict(attrs), self._open[-1]))
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in VOID_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.hidden:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._container = current.parent if current.tag in INLINE_TAGS else current
            self._after_break = False
            if self._open_tags["a"]:
                self._linked_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Flush the last block, dropping any unterminated tag or comment at the end of input."""
        if not re.match("<[A-Za-z!/?]", self.rawdata):
            super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            word_count = max(len(words), len(text.encode()) // BYTES_PER_WORD)
            self.blocks.append(Block(text, word_count, link_density, self._container))
        self._pieces, self._linked_chars, self._after_break = [], 0, False


def _build_element(
    tag: str, attributes: dict[str, str | None], enclosing: Element
) -> Element:
    """Build an element whose parent is its nearest non-inline ancestor.

    A heading's id just repeats its text, so it is ignored when inferring the role.
    """
    role_attrs = (
        ("class", "role")
        if tag in HEADING_LEVELS
        else ("class", "id", "role", "itemprop")
    )
    role_hints = " ".join(filter(None, map(attributes.get, role_attrs)))
    is_inline_advert, is_boilerplate, is_article = _declared_role(tag, role_hints)
    hidden = (
        enclosing.hidden
        or tag in INVISIBLE_TAGS
        or "hidden" in attributes
        or is_inline_advert
    )
    hidden = hidden or HIDDEN_STYLE.search(attributes.get("style") or "") is not None
    return Element(
        tag,
        enclosing.parent if enclosing.tag in INLINE_TAGS else enclosing,
        hidden,
        is_boilerplate,
        is_article,
    )


@lru_cache(maxsize=4096)
def _declared_role(tag: str, role_hints: str) -> tuple[bool, bool, bool]:
    """Infer ``(is_inline_advert, is_boilerplate, is_article)`` from a tag and its attributes."""
    if tag in ("html", "body", "main"):
        return False, False, tag == "main"
    words = {tag, *map(str.lower, NAME_WORD.findall(QUALIFIER.sub("", role_hints)))}
    is_inline_advert = tag in INLINE_TAGS and bool(words & ADVERT_WORDS)
    return (
        is_inline_advert,
        bool(words & BOILERPLATE_WORDS),
        bool(words & ARTICLE_WORDS),
    )


def _mark_boilerplate(elements: list[Element], blocks: list[Block]) -> None:
    """Propagate boilerplate and article flags to descendants. Parents must precede their children.

    Regardless of its name, an element is treated as a page wrapper if it contains most of the text
    and has a higher article score than the content outside all boilerplate. A headline in an
    article's own header counts as part of the article.
    """
    for block in blocks:
        block.element.words += round(block.words * (1 - block.link_density))
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.claim = max(
            element.parent.claim, element.claim, _article_score_from_child(element)
        )
    baseline_score = _article_score_outside_boilerplate(elements)
    for element in elements[1:]:
        parent = element.parent
        is_page_wrapper = (
            element.claim > baseline_score and 2 * element.words > elements[0].words
        )
        is_article_headline = (
            element.tag == "h1" and parent.tag == "header" and parent.article
        )
        element.furniture &= element.tag == "header" or not is_page_wrapper
        element.furniture |= (
            parent.parent if is_article_headline else parent
        ).furniture
        element.article |= parent.article


def _article_score_from_child(child: Element) -> int:
    """Return the article score that a child contributes to its parent.

    Boilerplate inside a form is a weak signal, because some sites wrap the whole page in one form.
    """
    if child.tag in ("h1", "main"):
        return 2
    return int(child.parent.tag == "form" if child.furniture else child.article)


def _article_score_outside_boilerplate(elements: list[Element]) -> int:
    """Score non-boilerplate content: 2 for an article with a headline, 1 for either alone."""
    in_article = {elements[0]: False}
    for element in elements[1:]:
        if element.parent in in_article and not element.furniture:
            in_article[element] = element.article or in_article[element.parent]
    return max(inside + (element.tag == "h1") for element, inside in in_article.items())


def _mark_main_content(elements: list[Element], blocks: list[Block]) -> bool:
    """Mark the element with the most paragraph text as the main content.

    The region is expanded to its enclosing article or the container of a nearby headline.
    Returns whether such an article or headline was found to delimit the main content.
    """
    for _, word_count, link_density, element in blocks:
        if not element.furniture:
            is_paragraph = element.tag in PROSE_TAGS or element.words <= word_count
            container = element.parent if is_paragraph and element.parent else element
            container.own_words += round(word_count * (1 - link_density))
    headline_containers = {
        el.parent for el in elements if el.tag == "h1" and not el.furniture
    }

    def find_headline_container(element: Element) -> Element | None:
        candidates = (element, element.parent, element.parent and element.parent.parent)
        return next((el for el in candidates if el in headline_containers), None)

    densest = max(
        elements,
        key=lambda el: el.own_words * (3 if find_headline_container(el) else 1),
    )
    article = densest
    while article and article.tag not in ("article", "main"):
        article = article.parent
    content_root = article or find_headline_container(densest)
    (content_root or densest).core = True
    for element in elements[1:]:
        element.core |= element.parent.core
    return content_root is not None
