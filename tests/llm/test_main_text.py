"""Main texts of made-up pages in the layouts of common site builders, with the texts they should give."""

import time

import pytest

from quarry.llm.main_text import extract_pages, read_page, scan

FIRST, SECOND = "The first paragraph of the article says this & that. " * 4, "A second one follows, with more to read. " * 5
ARTICLE = f"<p>{FIRST.replace('&', '&amp;')}</p>\n<p>{SECOND}</p>"
TEXT = f"{FIRST.strip()}\n{SECOND.strip()}"
MENU = '<ul class="x1"><li><a href="/">Start page</a><li><a href="/news">All the news</a><li><a href="/us">About us</a></ul>'
COMMENTS = "".join(f'<div class="comment"><p>Reader {n} writes a long answer to all of it, again and again.</p></div>' for n in range(30))

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Head</h1></header>{ARTICLE}</article></main><footer>Foot</footer>",
    "class that denies a sidebar": f'<nav>{MENU}</nav><div class="content no-sidebar"><h1>Head</h1>{ARTICLE}</div>',
    "class that mentions comments": f'{MENU}<div class="post has-comments"><h1>Head</h1>{ARTICLE}</div>',
    "class with a word of two meanings": f'<div class="market-share"><h1>Head</h1>{ARTICLE}</div>',
    "misnamed article": f'<p>Hi</p><div id="banner"><h1>Head</h1>{ARTICLE}</div>',
    "one form around the page": f'<form id="f"><input type="hidden" value="<p>">{MENU}<div><h1>Head</h1>{ARTICLE}</div><div class="search-box">Find</div></form>',
    "table": f'<table><tr><td width=120><a href="/">Start</a><br><a href="/b">More</a></td><td><h1>Head</h1>{ARTICLE}</td></tr></table>',
    "long discussion": f'<div class="entry"><h1>Head</h1>{ARTICLE}</div><section id="comments"><h2>Replies</h2>{COMMENTS}</section>',
    "advert and newsletter inside": f'<article><h1>Head</h1>{ARTICLE}<div class="ad-slot-2">Buy now</div><form class="newsletter">Join</form></article>',
    "cookie notice and sidebar": f'<div class="cookie-notice">We use them.</div><div id="page"><div class="body"><h1>Head</h1>{ARTICLE}</div><div class="sidebar">Side by side</div></div>',
    "tags without ends": f"<div><h1>Head</h1><p title=it's>{FIRST.replace('&', '&amp;')}<p class='a\"b'>{SECOND}</div><div class=footer>Foot",
}


@pytest.fixture(scope="module")
def texts(spark):
    """Every page on a host of its own."""
    rows = [(n, f"http://h{n}.example/", f"<html><head><title>T</title></head><body>{html}</body></html>") for n, html in enumerate(LAYOUTS.values())]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {name: next(row.text for row in found if row.page_id == n) for n, name in enumerate(LAYOUTS)}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layout(texts, layout):
    assert texts[layout] == f"Head\n{TEXT}"


def test_pages_of_a_host_agree_on_a_path(spark):
    """A page whose article is short keeps to the path of the others, though its intro is longer."""
    usual = '<div class="intro">Short.</div><div class="story s{n}">' + ARTICLE + "</div>"
    rows = [(n, "http://a.example/", usual.replace("{n}", str(n))) for n in range(5)]
    rows.append((9, "http://a.example/", f'<div class="intro">{"Few words. " * 9}</div><div class="story s9"><p>{"Some news today. " * 8}</div>'))
    found = {row.page_id: row.text for row in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{n: TEXT for n in range(5)}, 9: ("Some news today. " * 8).strip()}


@pytest.mark.parametrize("piece", ['<p a="', "<p a='\"", "<a ", '<p title="x>', "<!-- ", "<script ", "<div>", "<form>", '<p class="ad">x', "</p>"])
def test_a_broken_page_of_a_megabyte_takes_little_time(piece):
    start = time.process_time()
    read_page(piece * ((1 << 20) // len(piece)))
    assert time.process_time() - start < 10


def test_quotes_open_a_value_only_behind_an_equals_sign():
    tags = [tag[2:] for tag in scan("<p title=it's>one<a href='x>y' b=\"'>\">two<b 'c>three") if tag[2]]
    assert tags == [("p", " title=it's"), ("a", " href='x>y' b=\"'>\""), ("b", " 'c")]


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (2, "u", "<p>a", "x"), (None, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = sorted((row.text, row.n_chars) for row in extract_pages(pages).collect())
    assert found == [("", 0), ("", 0), ("", 0), ("a", 1)]
    assert extract_pages(pages.limit(0)).count() == 0
