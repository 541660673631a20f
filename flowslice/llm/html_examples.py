"""Generate the default training set for `html_text`: common page layouts with synthetic text.

The decision tree only uses structural features, so the words are random. Each template placeholder
is filled with text of the given type, and a page's label is the text generated for its article.
"""

import random
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Minimum and maximum word count for each placeholder type.
WORD_COUNT_RANGES = {
    "label": (1, 3),
    "line": (3, 12),
    "sentence": (4, 45),
    "paragraph": (1, 160),
}

HEADLINE = "<h1>{line}</h1>"
ARTICLE_PARTS = [
    *["<p>{paragraph}</p>"] * 8,
    "<h2>{line}</h2><p>{paragraph}</p>",
    "<h3>{label}</h3><p>{paragraph}</p>",
    "<h4>{line}</h4><p>{sentence}</p>",
    "<p>{paragraph}</p><p><a href='/'>{line}</a></p>",
    "<blockquote>{sentence}</blockquote>",
    "<pre>{sentence}</pre>",
    "<div>{paragraph}</div>",
    "<ul><li>{line}</li><li>{label}</li><li>{sentence}</li></ul>",
    "<table><tr><td>{label}</td><td>{line}</td></tr></table>",
]
SECTIONS = ["%s", "%s", "<section>%s</section>", "<div><div>%s</div></div>"]
ARTICLE_WRAPPERS = [
    "<article>%s</article>",
    "<main><article>%s</article></main>",
    "<div id='content'>%s</div>",
    "<div>%s</div>",
    "<table><tr><td>%s</td></tr></table>",
    "%s",
]
PAGE_WRAPPERS = ["%s", "%s", "<main>%s</main>", "<div id='main'>%s</div>"]
LINKS = "<ul>" + "<li><a href='/'>{label}</a></li>" * 4 + "</ul>"
LINK_ROW = "<a href='/'>{label}</a> | <a href='/'>{label}</a> | <a href='/'>{label}</a>"
BOILERPLATE_ABOVE = [
    f"<header><h1>{{label}}</h1><p>{{line}}</p><nav>{LINKS}</nav></header>",
    f"<nav>{LINKS}</nav>",
    f"<div>{LINKS}</div>",
    f"<div><div>{{label}}</div><div>{LINK_ROW}</div></div>",
    "<div class='cookie-notice'><p>{sentence}</p></div>",
    "<div class='advert'>{sentence}</div>",
]
BOILERPLATE_WITHIN = [
    "<div class='advert'>{sentence}</div>",
    "<aside><p>{sentence}</p></aside>",
    f"<div>{LINK_ROW}</div>",
    LINKS,
    "<form><p>{sentence}</p><label>{label}</label><input></form>",
]
BOILERPLATE_BELOW = [
    "<section id='comments'><h3>{label}</h3><article><p>{paragraph}</p></article></section>",
    "<div class='comment'><h4>{label}</h4><p>{paragraph}</p></div>",
    "<div><h3>{label}</h3>"
    + "<div><a href='/'>{label}</a><p>{sentence}</p></div>" * 2
    + "</div>",
    f"<aside><h2>{{label}}</h2><p>{{paragraph}}</p>{LINKS}</aside>",
    "<div><h3>{label}</h3><p><a href='/'>{line}</a></p><p><a href='/'>{line}</a></p></div>",
    "<footer>{sentence}</footer>",
    f"<div>{LINKS}</div>",
    f"<div><div>{LINK_ROW}</div><div>{{line}}</div></div>",
]
# Boilerplate that can only be identified by its position outside the article.
UNMARKED_BOILERPLATE = [
    "<div>{sentence}</div>",
    "<section><h3>{label}</h3><p>{sentence}</p></section>",
]
PLACEHOLDER = re.compile(r"\{(\w+)\}")


def generate_labelled_pages(
    spark: SparkSession, count: int = 500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic pages, each with its ``html`` and expected main ``text``."""
    rng = random.Random(seed)
    html, text = zip(*(_generate_page(rng) for _ in range(count)))
    return spark.createDataFrame(pa.table({"html": html, "text": text}))


def _generate_page(rng: random.Random) -> tuple[str, str]:
    main_text = []

    def fill_placeholder(placeholder: re.Match, lines: list[str]) -> str:
        min_words, max_words = WORD_COUNT_RANGES[placeholder[1]]
        num_words = min_words + round((max_words - min_words) * rng.random() ** 2)
        words = [f"w{rng.getrandbits(24):x}" for _ in range(num_words)]
        lines.append(" ".join(words))
        if rng.random() < 0.25 and (num_linked := rng.randint(0, num_words * 2 // 3)):
            words = ["<a href='/'>", *words[:num_linked], "</a>", *words[num_linked:]]
        return " ".join(words)

    def sample_boilerplate(templates: list[str], max_count: int) -> str:
        sampled = "".join(rng.sample(templates, rng.randint(0, max_count)))
        return PLACEHOLDER.sub(partial(fill_placeholder, lines=[]), sampled)

    section_template = rng.choice(SECTIONS)
    num_sections = rng.randint(1, 3)
    contents = [
        rng.choices(ARTICLE_PARTS, k=rng.randint(1, 5)) for _ in range(num_sections)
    ]
    headline = HEADLINE if rng.random() < 0.85 else ""
    parts = [headline, *(section_template % "".join(content) for content in contents)]
    article = [
        PLACEHOLDER.sub(partial(fill_placeholder, lines=main_text), part)
        for part in parts
    ]
    article.insert(
        rng.randint(1, len(article)), sample_boilerplate(BOILERPLATE_WITHIN, 1)
    )
    wrapper = rng.choice(ARTICLE_WRAPPERS)
    main_html = wrapper % "".join(article)
    if "<article>" in wrapper:
        main_html = rng.choice(PAGE_WRAPPERS) % (
            main_html + sample_boilerplate(UNMARKED_BOILERPLATE, 1)
        )
    if headline and wrapper != "%s":
        main_html = (
            sample_boilerplate(UNMARKED_BOILERPLATE, 1)
            + main_html
            + sample_boilerplate(UNMARKED_BOILERPLATE, 1)
        )
    body = (
        sample_boilerplate(BOILERPLATE_ABOVE, 3)
        + main_html
        + sample_boilerplate(BOILERPLATE_BELOW, 3)
    )
    return f"<html><body>{body}</body></html>", "\n".join(main_text)
