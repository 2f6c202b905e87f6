"""Tests for article extraction across synthetic HTML page layouts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrove.llm.html_text import extract_main_text, extract_article
from tallygrove.sources.tables import create_small_table
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support import assert_rows

TITLE = "A title"
PARAGRAPHS = [
    generate_prose(1, 60),
    "Short.",
    generate_prose(2, 40),
    generate_prose(3, 70),
]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "first": "".join(f"<p>{text}" for text in PARAGRAPHS[:2]),
    "second": "".join(f"<p>{text}" for text in PARAGRAPHS[2:]),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "wrapped": "".join(
        f"<div class=b><div><p>{text}</p></div></div>" for text in PARAGRAPHS
    ),
    "breaks": "<br><br>".join(PARAGRAPHS),
    "links": "<ul>"
    + "".join(f"<li><a href=/{i}>{generate_prose(i, 6)}</a>" for i in range(30))
    + "</ul>",
    "note": generate_prose(4, 14),
    "talk": "".join(
        f"<div><b>Reader {i}</b><p>{generate_prose(i, 80)}</p></div>"
        for i in range(10, 22)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article>{title}{body}</article>"
    "<aside>{note}</aside></main><footer>{note}</footer>",
    "classes": '<div id="topMenu">{links}</div><div class="cookie-notice">{note}</div><div class="post">{title}{body}'
    '</div><div id="comments">{talk}</div>',
    "no hints": "<div>{links}</div><div><div>{title}{body}</div><div>{links}<p>{note}</p></div></div><div>{note}</div>",
    "unmarked comments": "<div>{links}</div><div>{title}{body}</div><div><h3>Replies</h3>{talk}</div>",
    "furniture inside": '<article><header>{title}<p>By someone</p></header>{first}<div class="ad">{note}</div><form>'
    "<label>Mail</label></form><script>'</p>'</script>{second}<div>{links}</div><p hidden>{note}</p>"
    '<section class="comments">{talk}</section></article>',
    "siblings": "<div>{title}<div>{first}</div><div>{links}</div><div>{second}</div></div><div>{note}</div>",
    "title apart": "<div>{links}</div><div><div>{title}</div><div>{body}</div></div><div>{note}</div>",
    "table": "<table><tr><td>{links}<td>{title}{breaks}<tr><td>{note}</table>",
    "wrapper": '<form><div class="has-sidebar"><div class="entry">{title}{divs}</div><div class="sidebar">{note}</div>',
    "wrapped paragraphs": "<div>{links}</div><div>{title}{wrapped}</div><div>{note}</div>",
    "opaque classes": "<div class=c1>{links}</div><div class=c2>{title}{first}</div><div class=c3><p>{note}<p>{note}"
    "</div><div class=c2>{second}</div><div class=c4>{talk}</div>",
    "misleading class": '<div class="ad">{note}</div><article class="post comments-open">{title}{body}</article>',
    "site name": "<h1>Site</h1><div>{note}</div><div>{title}{body}</div><div>{note}</div>",
    "bare": "{title}{body}",
}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_only_article_text(layout):
    page = (
        "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>"
        + layout.format(**PARTS)
    )
    assert extract_article(page).split("\n") == [TITLE, *PARAGRAPHS]


def test_prefers_short_article_over_long_comment_thread():
    page = "<div>{title}{first}</div><div>{talk}</div>".format(**PARTS)
    assert extract_article(page).split("\n") == [TITLE, *PARAGRAPHS[:2]]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b &lt;p&gt;\n\t<i>c</i>d&#233;<!-- e --> <a href=/>f</a> <ul><li>g<li>h</ul><pre>i\n j"
    assert extract_article(page) == "a&b <p> cdé f\ng\nh\ni j"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_article(
            "<div>{links}</div><article></article><footer>{note}</footer>".format(
                **PARTS
            )
        )
        == ""
    )


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_article("<div>" * 20_000 + "deep") == "deep"
    assert extract_article("<p>line" * 20_000) == "\n".join(["line"] * 20_000)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div </div> <![ <!-- &# &#x110000; <td> <h1> <svg> ' = a".split()
        )
    )
)
def test_malformed_html_never_raises(fragments):
    extract_article("".join(fragments)).encode()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "<p>é😀", "old"),
        (1, "<p>é😀", "old"),
        (None, None, None),
        (3, "", "old"),
    ]
    pages = with_conflicting_columns(
        create_small_table(spark, rows, "page_id long, html string, text string")
    )
    actual_df = extract_main_text(pages).select("page_id", "text", "n_chars", "row")
    assert_rows(
        actual_df,
        [
            (1, "é😀", 2, "row"),
            (1, "é😀", 2, "row"),
            (None, "", 0, "row"),
            (3, "", 0, "row"),
        ],
    )
