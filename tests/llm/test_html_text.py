"""Test main-text extraction on synthetic pages with layouts the tree was not trained on."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowslice.llm import html_text, queries
from flowslice.llm.decision_tree import fit_tree
from flowslice.llm.html_blocks import FEATURES, parse_blocks
from flowslice.llm.html_examples import generate_labelled_pages
from tests.llm.support import generate_words, read_rows, table
from tests.support import assert_same_rows, collect_rows

FIRST, SECOND, ASIDE = (" ".join(generate_words(seed, 45)) for seed in range(3))
ARTICLE_HTML = (
    f"<h1>A headline</h1><p>{FIRST}</p><p>Yes.</p><h2>Next part</h2><p>{SECOND}</p>"
)
ARTICLE_TEXT = f"A headline\n{FIRST}\nYes.\nNext part\n{SECOND}"
UNTITLED = f"<p>{FIRST}</p><p>{SECOND}</p>"
UNTITLED_TEXT = f"{FIRST}\n{SECOND}"
MENU_HTML = "<a href=/>Home</a> <a href=/n>News</a> <a href=/c>Contact us</a>"

MARKUP_FRAGMENTS = [
    *"<>/&#;!['\"- =\0é",
    "<p>",
    "<a>",
    "</a>",
    "<h1>",
    "br",
    "script",
    "9" * 5000,
]
PAGES = {
    "semantic": (
        f"<title>T</title><header>Site</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}"
        f"<form><p>Sign up today</p></form><section class=comments><article><p>{ASIDE}</article>"
        f"</section></article><aside>{ASIDE}</aside></main><footer>{ASIDE}</footer>",
        ARTICLE_TEXT,
    ),
    "class names": (
        f"<body class=has-sidebar><div id=cookieBanner>{ASIDE}</div>"
        f"<div class=content-sidebar-wrap><div class=post-body>{ARTICLE_HTML}</div>"
        f"<div class=sidebar><p>{ASIDE}</div></div>",
        ARTICLE_TEXT,
    ),
    "no hints": (
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>All rights</div>",
        ARTICLE_TEXT,
    ),
    "inside one form": (
        f"<form><div>{MENU_HTML}</div><article>{ARTICLE_HTML}</article></form>",
        ARTICLE_TEXT,
    ),
    "untitled inside one form": (
        f"<form><div class=menu>{MENU_HTML}</div><div>{UNTITLED}</div></form>",
        UNTITLED_TEXT,
    ),
    "names that qualify": (
        f"<div class='page has-sidebar'><article class='tag-social category-search'>{UNTITLED}"
        f"</article><div class=sidebar><p>{ASIDE}</div></div>",
        UNTITLED_TEXT,
    ),
    "unclosed header": (
        f"<header>{MENU_HTML}<article>{UNTITLED}</article>",
        UNTITLED_TEXT,
    ),
    "comments outweigh the article": (
        "<article><h1>Brief</h1><p>That is all.</article>"
        f"<div id=comments><article><h1>Wrong</h1><p>{ASIDE}</article></div>",
        "Brief\nThat is all.",
    ),
    "comments under an empty article": (
        f"<article></article><div id=comments><article><p>{ASIDE}</article></div>",
        "",
    ),
    "unmarked comments in main": (
        f"<main><article>{ARTICLE_HTML}</article><div><h2>2 answers</h2><b>Ann</b><p>{ASIDE}</div></main>",
        ARTICLE_TEXT,
    ),
    "meaningless names": (
        f"<div class=c1>{MENU_HTML}</div><div class=c2>We count visits to improve this site.</div>"
        f"<div class=c3>{ARTICLE_HTML}</div><div class=c4><h3>Your say</h3><p>{ASIDE}</div>",
        ARTICLE_TEXT,
    ),
    "anchors, links and inline adverts": (
        f"<article><p>{FIRST} <span class=ad>Buy now</span><h2 id=binary-search>Binary search</h2>"
        f"<p>{SECOND}<p><a href=/r>The whole report is here</a></article>",
        f"{FIRST}\nBinary search\n{SECOND}\nThe whole report is here",
    ),
    "script without spaces": (
        f"<div>{MENU_HTML}</div><div><h1>題</h1><p>{'字' * 300}</div><div>Ours alone since 1999</div>",
        f"題\n{'字' * 300}",
    ),
    "inline markup": (
        "<article><p> a&amp;b&nbsp;&#x1F600;\n<b>bo</b>ld <a href='x>y'>link</a><br>on"
        "<script>if (a<b) '</p>'</script><!-- <p>no --><span hidden>no</span><p>&lt;p&gt;",
        "a&b 😀 bold link on\n<p>",
    ),
    "cut short": (f"<article><p>{FIRST}</p></i></div><![odd[x]]><a href='x", FIRST),
    "very long": ("<article>" + f"<p>{FIRST}" * 5000, "\n".join([FIRST] * 5000)),
    "very deep": ("<div>" * 20_000 + FIRST, FIRST),
    "only furniture": (f"<nav>{MENU_HTML}</nav><footer>{ASIDE}</footer>", ""),
    "plain text": (FIRST, FIRST),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.fit(generate_labelled_pages(spark))


@pytest.fixture(scope="module")
def extracted(spark, tree):
    rows = [(name, page, "stale") for name, (page, _) in PAGES.items()] * 2
    pages = table(spark, rows, "name string, html string, text string")
    return collect_rows(html_text.extract(pages, tree), "name", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert [text for page_name, text in extracted if page_name == name] == [
        PAGES[name][1]
    ] * 2


def test_held_out_block_accuracy(spark, tree):
    pages = generate_labelled_pages(spark, count=200, seed=99).withColumnRenamed(
        "text", "wanted"
    )
    actual, expected = set(), set()
    for text, expected_text in collect_rows(
        html_text.extract(pages, tree), "text", "wanted"
    ):
        actual.update(text.split("\n"))
        expected.update(expected_text.split("\n"))
    assert len(actual & expected) >= 0.95 * len(actual | expected)


def test_extracts_articles_from_crawled_pages(spark, small_data):
    expected = []
    for page in read_rows(small_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("<br?>", " ", article))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, small_data), expected)


def test_handles_empty_input(spark):
    empty_df = table(spark, [], "html string, text string")
    assert html_text.extract(empty_df, html_text.fit(empty_df)).isEmpty()


def test_block_features_include_adjacent_blocks():
    texts, features = parse_blocks("<p><a>ab cd</a><p>one <a>two</a><p>x")
    assert texts == ["ab cd", "one two", "x"]
    assert features[1][:6] == (2, 0.5, 2, 1.0, 1, 0.0)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_parser_handles_arbitrary_markup(fragments):
    texts, features = parse_blocks("".join(fragments))
    assert all(text == " ".join(text.split()) != "" for text in texts)
    assert [len(row) for row in features] == [len(FEATURES)] * len(texts)


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(0, 10, (400, 3)).astype(float)
    labels = (features[:, 0] > 6) | (features[:, 2] < 2)
    assert list(fit_tree(features[:300], labels[:300]).predict(features[300:])) == list(
        labels[300:]
    )
