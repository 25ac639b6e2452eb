"""Test the minimum cut against exhaustive search, and text extraction on synthetic pages."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import read_fixture_rows, sort_rows, generate_text, table
from tests.support import get_fixture_dir, rows
from tillwise.llm import extraction, queries

ONE, TWO, NOISE = (f"{generate_text(seed, 45)}." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>No</p><h2>More</h2><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nNo\n\nMore\n\n{TWO}"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Some section</a>" * 4 + "</ul>"

LAYOUTS = [
    f"<header><p>{NOISE}</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{NOISE * 9}</p></article></section></main>"
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    f"<div class=topMenu>{NAV_LINKS_HTML}</div><div class='cookie-notice'>{NOISE}</div>"
    f"<div class='wrap has-sidebar'><div class=post-body>{ARTICLE_HTML}</div>"
    f"<div id=sidebar><p>{NOISE}</p></div></div>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>Imprint and terms</p>{NAV_LINKS_HTML}</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather: fine<tr><td>All rights reserved</table>",
    f"<body><form id=page><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form></body>",
    f"<article><header><h1>Title</h1></header><p>{ONE}<div class=advert>{NOISE}</div><p>No"
    f"<h2>More</h2><form><label>Your name</label></form><p>{TWO}<footer>Share</footer></article>",
    f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}</p><p>No</p></div>"
    f"<div><h2>More</h2><p>{TWO}</p></div></div><div>Contact us</div>",
    f"<div>{NAV_LINKS_HTML}</div><div><div>Title</div><div>{ONE}</div><div>No</div><div>More</div>"
    f"<div>{TWO}</div></div><div>Contact us</div>",
    f"<head><title>Site</title><script>var end = '</p>';</script>{ARTICLE_HTML}<p hidden>{NOISE}</p>",
    f"<header><h1>Site</h1>{NOISE * 9}</header><div class=ad>{NOISE * 99}</div><article>{ARTICLE_HTML}",
    f"<article><section><h1>Title</h1><p>{ONE}</section><table><tr><td>No<td>More</table>{TWO}"
    "</article><article><a href=/next>Next story</a><p>A teaser.</p></article>",
]
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    f"<nav>{NAV_LINKS_HTML}</nav>": "",
    "<article><p> a&amp;b\n\t&#233;&nbsp;<b>c</b>d<br>e<!-- f --></i><p>1 < 2": (
        "a&b é cd e\n\n1 < 2"
    ),
    "<div>" * 3000 + ONE: ONE,
    f"<article>{'<p>Word' * 20_000}</article>": "\n\n".join(["Word"] * 20_000),
}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_minimum_cut_minimizes_cost_then_content_block_count(terminals, edges):
    def compute_cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(odds) for odds, label in zip(terminals, labels) if label != (odds > 0)
        )
        pairwise_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return unary_cost + pairwise_cost, sum(labels)

    min_cost = min(map(compute_cost, product([False, True], repeat=7)))
    assert compute_cost(extraction.minimum_cut(terminals, edges)) == min_cost


@pytest.mark.parametrize("learned", [False, True])
def test_extracts_article_from_every_layout(spark, learned):
    expected = dict.fromkeys(LAYOUTS, ARTICLE_TEXT) | EDGE_CASE_PAGES
    pages = [*enumerate(expected), (None, LAYOUTS[0]), (None, LAYOUTS[0])]
    pages_df = table(spark, [(*page, "theirs") for page in pages], "page_id html text")
    weights = (
        extraction.fit_block_classifier(pages_df)
        if learned
        else extraction.PRIOR_WEIGHTS
    )
    actual = rows(extraction.extract_main_text(pages_df, weights), "page_id", "text")
    assert actual == sort_rows((page_id, expected[page]) for page_id, page in pages)


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = table(spark, [], "page_id html")
    assert extraction.fit_block_classifier(pages_df) == extraction.PRIOR_WEIGHTS
    assert extraction.extract_main_text(pages_df).collect() == []


def test_extracts_fixture_articles_with_and_without_semantic_tags(spark):
    def parse_article(page: str) -> str:
        blocks = re.split("<p>", re.search("<article>(.*)</article>", page, re.S)[1])
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_fixture_rows("pages", "page_id", "url", "html", scale="sf0.01")
    expected = sorted(
        (key, url, parse_article(page), len(parse_article(page)))
        for key, url, page in pages
    )
    assert rows(queries.main_texts(spark, get_fixture_dir("sf0.01"))) == expected

    weights = extraction.fit_block_classifier(
        table(spark, pages[:100], "page_id url html")
    )
    tag_pattern = r'(?<=[</])(article|nav|footer|div class="ad")>'
    stripped_df = table(
        spark,
        [(key, re.sub(tag_pattern, "div>", p)) for key, _, p in pages[100:]],
        "page_id html",
    )
    actual = rows(extraction.extract_main_text(stripped_df, weights), "page_id", "text")
    assert len(
        set(actual) & {(key, text) for key, _, text, _ in expected}
    ) > 0.95 * len(actual)
