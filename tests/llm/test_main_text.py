"""Main text of made-up pages in several layouts."""

import pytest

from grist.llm.main_text import extract_main_text, main_text

LONG = "A sentence of some length that stands in the text of the page. " * 4
TEXT = " ".join(LONG.split())
MENU = '<ul><li><a href="/a">Start</a><li><a href="/b">News</a></ul>'

PAGES = {
    "article beside menu, advert and footer": (
        f"<body><nav>{MENU}</nav><div class='ad'>Buy this. {LONG}</div><article><h1>Title</h1><p>{LONG}<p>End.</article>"
        f"<footer>&copy; Us. {LONG}</footer></body>",
        f"Title\n{TEXT}\nEnd.",
    ),
    "divisions only": (
        f"<div id=top-menu>{MENU}</div><div class=columns><div class='left sidebar'><p>{LONG}</div><div class=post><h2>Title</h2>"
        f"<div><p>{LONG}</p><p>{LONG}</p></div></div></div><div id=comments><p>First! {LONG}</div>",
        f"Title\n{TEXT}\n{TEXT}",
    ),
    "comments as a list": (f"<article><p>{LONG}</article><ol class=commentlist><li>{LONG}</ol>", TEXT),
    "links without a class": (f"<div>{MENU * 9}</div><div><p>{LONG}<p>{LONG}</div>", f"{TEXT}\n{TEXT}"),
    "scripts with tags, comments, references": (
        f"<title>No</title><script>x='</p><p>No'</script><!-- <p>No --><p>1 &lt; 2 &amp;amp; caf&eacute;&#33; &am a<b>b</b>c {LONG}",
        f"1 < 2 &amp; café! &am abc {TEXT}",
    ),
    "lists, tables and lines": (
        f"<article><p>{LONG}<ul><li>one<li>two<br>three</ul><table><tr><td>x<td>y<tr><td>z</table>last</article>",
        f"{TEXT}\none\ntwo three\nx\ny\nz\nlast",
    ),
    "whole page in a form": (f"<form><input name=q><div><p>{LONG}</p></div></form>", TEXT),
    "header with the title in the article": (f"<header>{LONG}</header><article><header><h1>T</h1></header><p>{LONG}</article>", f"T\n{TEXT}"),
    "breaks off in a tag": (f"<article><p>{LONG}</p><p>more</p><a href='/x", f"{TEXT}\nmore"),
    "text without elements": ("just\n some   text", "just some text"),
    "hidden parts": (f"<p hidden>{LONG}<p style='display: none'>{LONG}<p>{LONG}", TEXT),
    "nothing": ("", ""),
    "menu only": (f"<nav>{MENU}</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 50_000 + LONG) == TEXT
    assert main_text(f"<article>{f'<p>{LONG}' * 20_000}").count("\n") == 19_999
    assert main_text("<p" * 100_000) == ""


def test_rows(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, "u", f"<p>{LONG}é", "x"), (1, "u", f"<p>{LONG}é", "x"), (2, None, None, None), (None, "v", "", "x")]
    got = sorted((tuple(r) for r in extract_main_text(spark.createDataFrame(rows, schema)).collect()), key=str)
    full = (1, "u", f"{TEXT} é", len(TEXT) + 2)
    assert got == sorted([full, full, (2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
