from __future__ import annotations

import html
import re

import numpy as np
import pytest

from headroom.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    parse_main_text,
)
from headroom.llm.queries import page_texts
from tests.comparing import make_df, collect_sorted, run_sql
from tests.llm.corpora import prose

ONE = prose(70, 1)
TWO = prose(50, 2)
THREE = prose(90, 3)
OTHER = prose(25, 4)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
TEXT = f"Title {ONE} Short. {TWO} End."
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(6)) + "</ul>"
PAGES = {
    "semantic": f"<header><h1>Site</h1>{OTHER}</header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f'<section id="comments"><article><p>{THREE * 3}</p></article></section></main>'
    f"<aside>{THREE}</aside><footer>{OTHER}</footer>",
    "named": f'<div class="site-header">{OTHER}</div><div id="cookieNotice">{THREE}</div>'
    f'<div class="page with-sidebar"><div class="post">{BODY}</div><div class="sidebar">{OTHER}</div></div>',
    "unmarked": f"<div>{MENU}</div><div>Buy <b>now</b></div><div>{BODY}</div><div>{MENU}<p>{OTHER}</p></div>",
    "unmarked comments": f"<div>{BODY}</div><div>"
    + f"<div><p>Ann</p><p>{THREE * 2}</p></div>" * 3
    + "</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Weather<br>Rain<tr><td>Imprint</table>",
    "bare": f"<body><div>Welcome</div>{MENU}{BODY}{MENU}<div>Imprint</div>",
    "form around all": f"<form>{MENU}<div>{BODY}</div></form>",
    "headline apart": f"{MENU}<div><h1>Title</h1><div>{BODY.removeprefix('<h1>Title</h1>')}</div></div>{MENU}",
    "div paragraphs": f"{MENU}<div>{BODY.replace('p>', 'div>')}</div><div>Imprint</div>",
    "sections": f"{MENU}<div><h1>Title</h1><section><p>{ONE}<p>Short.</section>"
    f"<section><p>{TWO}<p>End.</section></div><div>Imprint</div>",
    "lead apart": f'{MENU}<div><h1>Title</h1><div>{ONE}</div><div class="text"><p>Short.<p>{TWO}<p>End.</div></div>',
    "two halves": f'<div id="content"><header><h1>Title</h1></header><div><p>{ONE}<p>Short.</div>'
    f'<div class="promo">{OTHER}</div><div><p>{TWO}<p>End.</div></div><div>Imprint</div>',
    "misleading names": f'<div class="sidebar-layout"><main><div class="tag-social comments-open">{BODY}</div></main>'
    f"<aside>{THREE * 3}</aside></div>",
    "interrupted": f'<article><header><h1>Title</h1></header><p>{ONE}<div class="ad">{THREE}</div><p>Short.'
    f'<script>x="</p>"</script><!-- note --><form><label>Mail</label></form><p hidden>{OTHER}</p><p>{TWO}<p>End.'
    f"{MENU}<footer>Share</footer></article>",
    "teaser as article": f'<div>{BODY}</div><div><article><h3><a href="/x">Next</a></h3><p>{OTHER}</p></article></div>',
    "replies as articles": f'<div class="post">{BODY.replace("h1", "h2")}</div><ol>'
    + f"<li><article><p>{THREE}</p></article>" * 3,
    "inline advert": f'<article><h1>Title</h1><p>{ONE} <span class="ad"><a href="/x">Buy <b>now</b></a></span>'
    f"<p>Short.<p>{TWO}<p>End.</article>",
    "loose controls": f'<main>{BODY}<div><label>Mail</label><input></div><div role="search">Find</div>'
    f'<video>No player</video><ol class="commentlist"><li>{OTHER}</ol></main>',
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        parse_main_text(
            f"<html><head><title>Tab</title><style>p{{}}</style></head>{PAGES[layout]}"
        )
        == TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&#33; &eacute;\n\t <b>bo</b>ld<br>next</p>",
            "a &lt; b! é bold next",
        ),
        (
            '<p>See <a href="/x">this</a>, then <i><b>that</i></b>.<p><b>open<p>last',
            "See this, then that. open last",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("</div></html><![odd]><p>text</span></body>", "text"),
        (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["references", "inline", "plain", "broken", "no article", "deep"],
)
def test_parses_markup_like_a_browser(page, text):
    assert parse_main_text(page) == text


def test_smoothing_classifies_short_line_between_dense_lines_as_dense():
    smoothed = gaussian_smooth(
        np.array([2.0, 3, 2, 2, 2, 300, 5, 280, 2, 2, 2, 3]), 1.0
    )
    is_dense = smoothed >= cluster_threshold(smoothed)
    assert is_dense[5:8].all() and not is_dense[:4].any() and not is_dense[9:].any()


def test_handles_edge_case_pages(spark):
    paragraphs = [prose(40, n) for n in range(3000)]
    rows = [
        (1, None, None, 0),
        (2, "u", "", 0),
        (3, "u", "<p>\U0001f600", 0),
        (3, "u", "<p>\U0001f600", 0),
    ]
    rows.append((None, "u", "<p>".join(paragraphs), 0))
    pages = make_df(spark, "page_id long, url string, html string, text int", rows)
    assert collect_sorted(
        page_texts(spark, {"pages": pages}), "page_id", "text", "n_chars"
    ) == [
        (1, "", 0),
        (2, "", 0),
        (3, "\U0001f600", 1),
        (3, "\U0001f600", 1),
        (None, " ".join(paragraphs), len(" ".join(paragraphs))),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_sample_articles_with_or_without_semantic_markup(spark, sample_data):
    folder = sample_data / "sf0.01"
    pages = collect_sorted(run_sql(folder, "SELECT page_id, html FROM pages"))
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for _, page in pages
    ]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert [
        text for _, text in collect_sorted(page_texts(spark, folder), "page_id", "text")
    ] == expected

    non_semantic_pages = [
        re.sub(r'(article|nav|footer|div class="ad")>', "div>", page)
        for _, page in pages
    ]
    assert (
        np.mean(
            [
                parse_main_text(page) == text
                for page, text in zip(non_semantic_pages, expected)
            ]
        )
        >= 0.95
    )
