"""Test article extraction and boilerplate removal, with and without semantic markup.

All pages are synthetic.
"""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.helpers import frame, random_text, add_conflicting_columns
from tillmark.llm import queries
from tillmark.llm.html_text import extract_main_text, extract_article_text
from tillmark.llm.runtime import read_table

PAGES_SCHEMA = "page_id long, html string"

A, B, C, NOISE = (random_text(random.Random(n), 60) for n in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>"
ARTICLE_TEXT = f"Title\n{A}\nYes.\n{B}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(12)) + "</ul>"
)
COMMENTS_HTML = f"<div><b>reader</b><p>{NOISE}</p></div>" * 9

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <footer>Tags</footer></article></main>
        <aside><p>{NOISE}</p></aside><footer>Legal</footer>""",
    "no hints": f"""<div>{NAV_LINKS_HTML}</div><div>We use cookies on this site.</div>
        <div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Legal</table>",
    "longer comments": f"<div class=post>{ARTICLE_HTML}</div><div id=userComments>{COMMENTS_HTML}</div>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article></section></article>",
    "inserts": f"""<article>{ARTICLE_HTML}<div class="ad">Buy</div><form>Email <button>Go</button></form>
        <script>a = "</p>"</script><style>p {{}}</style><p hidden>No</p><!-- no --></article>""",
    "wrappers": f"<form><div class=ad-layout>{ARTICLE_HTML}<div class=sidebar>No</div></div></form>",
    "modifiers": f"<h1>Title</h1><div class='post has-comments tag-ads'><p>{A}<p>Yes.<p>{B}</div>",
    "bare": f"<title>No</title>{NAV_LINKS_HTML}{ARTICLE_HTML}",
    "headline apart": f"{NAV_LINKS_HTML}<div><h1>Title</h1><div><p>{A}<p>Yes.<p>{B}</div></div>",
    "article header": f"<article><header><h1>Title</h1></header>{A}<br>Yes.<br>{B}</article>",
    "two parts": f"""<div>{NAV_LINKS_HTML}</div><div><div class=text><h1>Title</h1><p>{A}</p></div></div>
        <div>{NAV_LINKS_HTML}</div><div><div class=text><p>Yes.</p><p>{B}</p></div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article_text(f"<html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


def test_preserves_lists_quotes_tables_and_links_in_article():
    page = f"""{NAV_LINKS_HTML}<div><h2>Head</h2><p>See <a href=x>this</a>, <i>un</i>done.</p>
        <ul><li>{A}<li>{B}<li>{C}</ul><blockquote>Said</blockquote>
        <table><tr><td>1<td>2</table></div>"""
    assert (
        extract_article_text(page)
        == f"Head\nSee this, undone.\n{A}\n{B}\n{C}\nSaid\n1\n2"
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> a&nbsp;\n\t&amp;lt; &#x1F600;&eacute; &unknown; 1 < 2 </p><p> </p><pre>b\n  c</pre>"
    assert extract_article_text(page) == "a &lt; 😀é &unknown; 1 < 2\nb c"


HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <a> <li> <td> <![ <!-- <? &# ; x é <article> <nav> ' = /"


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " ", "\n"]), max_size=30).map(
        "".join
    )
)
def test_malformed_html_produces_trimmed_blocks(page):
    text = extract_article_text(page)
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        *[(None, "😀 plain")] * 2,
    ]
    rows += [(4, "<div>" * 20_000 + "deep"), (5, "<p>word" * 20_000)]
    result_df = extract_main_text(
        add_conflicting_columns(frame(spark, rows, PAGES_SCHEMA), "text", "n_chars")
    )
    expected_texts = [
        "",
        "",
        "",
        "😀 plain",
        "😀 plain",
        "deep",
        "\n".join(["word"] * 20_000),
    ]
    assert_rows_equal(
        result_df,
        [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(frame(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_articles_from_sample(spark, sample):
    expected = []
    for page in read_table(spark, sample, "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.html_main_text(spark, sample), expected)
