"""Tests for min-cut labeling against brute force, and for main text extraction on synthetic pages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.html_extraction import (
    PRIOR_WEIGHTS,
    Page,
    extract_main_text,
    fit_block_weights,
)
from shelfcast.llm.min_cut import min_cut_labels
from tests.frames import create_df
from tests.llm.corpora import collect_by_id
from tests.llm.layouts import random_page

FIRST_PARAGRAPH = "The river rose through the night and by morning had covered the lower meadow entirely."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, and the ferry stayed tied to its post for three days."
STORY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Flood {FIRST_PARAGRAPH} No {SECOND_PARAGRAPH}"
INTRO_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No</p>"
COMMENT_HTML = "<p>I was there and can say that it looked a good deal worse than this report makes it sound.</p>"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a><li><a href='/shop'>Shop</a></ul>"
PAGES = {
    "landmarks": f"<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><article>{STORY}</article>"
    f"<aside>{COMMENT_HTML}</aside><footer>2020</footer>",
    "class names": f"<div id=topMenu>{MENU_HTML}</div><div class='post'>{STORY}</div>"
    f"<div class='user-comments'>{COMMENT_HTML * 9}</div>",
    "no hints": f"<div>{MENU_HTML}</div><div>{STORY}</div><div><div>Sign in to go on</div>{MENU_HTML}</div>"
    "<div>(c) Gazette</div>",
    "headline apart": f"<div>{MENU_HTML}</div><div><h1>Flood</h1><div>{STORY.partition('</h1>')[2]}</div></div>Imprint",
    "table layout": f"<table><tr><td>{MENU_HTML}<td>{STORY}<td>Weather: wet<tr><td>Imprint</table>",
    "page-wide form": f"<form><div class='has-sidebar'><main>{STORY}</main>"
    f"<div class=sidebar>{COMMENT_HTML}</div></div></form>",
    "layout without a headline": f"<form><div class=with-ads>{MENU_HTML}{STORY.replace('h1', 'h2')}</div></form>",
    "comments as articles": f"<article>{STORY}</article>"
    f"<section id=comments><article>{COMMENT_HTML * 9}</article></section>",
    "unnamed comments": f"<div>{STORY}</div><div><h3>3 answers</h3>{f'<div><b>Kim</b>{COMMENT_HTML}</div>' * 3}</div>",
    "furniture inside": f"<article><header><h1>Flood</h1><p>By Kim</p></header><p>{FIRST_PARAGRAPH}<div class=ad>{COMMENT_HTML}</div>"
    f"<p>No<form><p>Subscribe today.</p><input></form><p>{SECOND_PARAGRAPH}</p>{MENU_HTML}<footer>Tags</footer></article>",
    "unread parts": f"<title>T</title><style>p{{}}</style><script>'</p>x'</script><article>{STORY}<!-- <p>y</p> -->"
    "<p hidden>z</p><div style='display: none'><p>z</p></div><button>Like</button><![if x]></article>",
    "cut off": f"<nav>{MENU_HTML}</nav><article><h1>Flood</h1><p><b>{FIRST_PARAGRAPH}<br><p>No</b><p>{SECOND_PARAGRAPH}</p><p cla",
    "a discussion": f"<article>{INTRO_HTML}<section id=discussion><p>{SECOND_PARAGRAPH}</p></section></article>",
    "related work": f"<main>{INTRO_HTML}<section id='related-work'><p>{SECOND_PARAGRAPH}</p></section></main>",
    "about searching": f"<nav>{MENU_HTML}</nav><main><section id='binary-search'>{STORY}</section></main>",
    "a flag as a class": "<article><h1>Flood</h1><div class='entry-content social-sharing-enabled'>"
    f"{STORY.partition('</h1>')[2]}</div></article>",
    "inline furniture": f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class='cookie-notice'>We use cookies here.</span></p>"
    f"<p>No</p><ins class=advert>Buy two umbrellas and get a third.</ins><p>{SECOND_PARAGRAPH}</p></article>",
}
FRAGMENTS = "<p> </p> <li> <td> <svg> </svg> <a </a> <div </div> hidden> > < <![ <!-- &# 9 <b> </b> x".split()


def main_text(html: str, weights: dict = PRIOR_WEIGHTS, smoothness: float = 1.0) -> str:
    page = Page(html)
    return page.text(page.labels(np.array(list(weights.values())), smoothness))


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
@settings(deadline=None, database=None, max_examples=300)
def test_min_cut_matches_brute_force(scores, edges):
    def compute_cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_labels(scores, edges)) == min(
        product((False, True), repeat=7), key=compute_cost
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_main_text(layout):
    assert main_text(PAGES[layout]) == TEXT


def test_neighbor_smoothing_overrides_classifier():
    page = Page(
        f"<div><p>{FIRST_PARAGRAPH}</p><div><a href=map>See the map</a></div><p>{SECOND_PARAGRAPH}</p></div>"
    )
    weights = np.array(list(PRIOR_WEIGHTS.values()))
    assert (np.array(page.features()) @ weights > 0).tolist() == [True, False, True]
    assert page.labels(weights) == [True] * 3


def test_keeps_shorter_second_article_in_main_element():
    html = f"<main><article>{STORY * 4}</article><article><h2>Later</h2><p>{FIRST_PARAGRAPH}</p></article></main>"
    assert main_text(html) == " ".join([*[TEXT] * 4, "Later", FIRST_PARAGRAPH])


def test_preserves_spacing_around_retained_inline_element_with_class():
    assert (
        main_text(
            f"<article><p>{FIRST_PARAGRAPH} (<em class=search>re</em>search) {SECOND_PARAGRAPH}"
        )
        == f"{FIRST_PARAGRAPH} (research) {SECOND_PARAGRAPH}"
    )


def test_weights_fitted_without_prior_generalize_and_improve_with_smoothing(spark):
    pages_df = create_df(
        spark, map(random_page, range(300)), "html string, article string"
    )
    weights = fit_block_weights(pages_df, truth="article", prior={}, stiffness=3e-5)
    held_out = [random_page(seed) for seed in range(5000, 5200)]
    baseline_accuracy, smoothed_accuracy = (
        np.mean(
            [main_text(html, weights, smoothness) == text for html, text in held_out]
        )
        for smoothness in (0, 1)
    )
    assert smoothed_accuracy > max(baseline_accuracy, 0.85)


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<p> Fish &amp; chips&nbsp;&#163;3,\n\t<i>un</i>beatable &amp;lt; a<br>b 1 < 2 </p><pre>x\n  y</pre>"
    assert main_text(html) == "Fish & chips £3, unbeatable &lt; a b 1 < 2 x y"


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=500)
def test_parses_malformed_markup(fragments):
    assert main_text(" ".join(fragments)) == main_text(" ".join(fragments)).strip()


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<article>{STORY * 3000}</article>") == " ".join([TEXT] * 3000)
    assert main_text("<div><span>" * 20_000 + STORY + "&#" + "9" * 5000).startswith(
        TEXT
    )


def test_fitted_weights_extract_main_text_from_all_layouts(spark):
    rows = [
        (page_id, None, html)
        for page_id, html in enumerate(
            [*PAGES.values(), None, "", f"<nav>{MENU_HTML}</nav>"]
        )
    ]
    pages_df = create_df(spark, rows, "page_id long, url string, html string")
    weights = fit_block_weights(pages_df)
    assert weights != PRIOR_WEIGHTS == fit_block_weights(pages_df.limit(0))
    assert collect_by_id(extract_main_text(pages_df, weights), "text") == dict(
        enumerate([TEXT] * len(PAGES) + [""] * 3)
    )
