"""Page texts of hand-written pages: site templates, compound names, open elements and very long pages."""

from __future__ import annotations

import time

import pytest

from sitepulse.llm.webpages import main_text, parse_page, text_without


def alone(page: str) -> str:
    """Text of a page whose site has no template."""
    return text_without(**parse_page(page), template=None)


def test_template_without_any_known_name_is_removed(spark):
    menu = "<div class=x1><div>Home</div><div>Prices</div></div>"
    rows = [(i, "http://a.example/", f"<body>{menu}<div><p>Story {i}</p></div><div>All rights reserved</div></body>") for i in range(5)]
    rows += [(9, "http://b.example/", f"<body>{menu}<p>Alone</p></body>")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}" for i in range(5)}, 9: "Home\n\nPrices\n\nAlone"}


def test_template_around_an_article_keeps_the_article(spark):
    rows = [(i, "http://a.example/", f"<div>Welcome<article><p>Same start</p><p>{i}</p></article>Goodbye</div>") for i in range(4)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Same start\n\n{i}" for i in range(4)}


@pytest.mark.parametrize(
    "page,text",
    [
        ("<p>Hello <script>x</script>big <style>y</style>world</p>", "Hello big world"),
        ("<article><p>Text</p><div class='comment-list'>No</div><div id=cookie_banner>No</div></article>", "Text"),
        ("<body class='has-sidebar'><article><div class='article-header'>Head</div><div class=header>Line</div></article>", "Head\n\nLine"),
        ("<table><tr><td>a<td>b<tr><td>c<table><tr><td>d</table>e</table>", "a\n\nb\n\nc\n\nd\n\ne"),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", "a\n\nb\n\nc\n\nd"),
        ("a < b &lt; c<!-- no --> d <a title='x>y'>e</a> <b class=", "a < b < c d e"),
        ("text <!-- never closed", "text"),
    ],
)
def test_blocks(page, text):
    assert alone(page) == text


@pytest.mark.parametrize("part", ['<a "', '<a x="', "<!", "<table><tr><td>a<td>b", "<div>x", "<li><p>x", "<ul><li>x", "</p>", "<script>"])
def test_time_grows_with_the_length_of_a_page(part):
    start = time.process_time()
    parse_page(part * 40_000)
    assert time.process_time() - start < 20  # quadratic work would take many minutes
