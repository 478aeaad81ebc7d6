"""Tests for main-text extraction from HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skyledger.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpora import documents, validate_and_collect

MEDIUM_TEXT = "It was the end of a long day in the hills, and all of us were glad to be at home again."
LONG_TEXT = " ".join([MEDIUM_TEXT] * 3)
KEYWORDS = "cheap flights hotels cars insurance cruises tickets visas tours luggage maps guides deals"
LINKS = '<div><a href="/a">Home</a> | <a href="/b">Archive</a></div>'

PAGES = {
    "short blocks inherit": (
        f"<div>Site</div>{LINKS}<div>Log in</div><div>{LONG_TEXT}</div><div>Yes.</div><div>{LONG_TEXT}</div><div>© 2025</div>",
        [LONG_TEXT, "Yes.", LONG_TEXT],
    ),
    "near-good blocks need a good neighbour": (
        f"<div>{MEDIUM_TEXT}</div>{LINKS}<div>{LONG_TEXT}</div><div>So.</div><div>{MEDIUM_TEXT}</div><div>Top</div>{LINKS}",
        [LONG_TEXT, "So.", MEDIUM_TEXT],
    ),
    "keywords are no prose": (
        f"<div>{KEYWORDS}</div><h2>Title</h2><div>{LONG_TEXT}</div>",
        ["Title", LONG_TEXT],
    ),
    "siblings of content stay": (
        f"{LINKS}<div><p>Hi.<p>{LONG_TEXT}<p>Bye.</div><div>Imprint</div>",
        ["Hi.", LONG_TEXT, "Bye."],
    ),
    "furniture goes": (
        f"<header>{LONG_TEXT}</header><div id=cookie-bar>{LONG_TEXT}</div><main><article><header><h1>Title</h1>by us</header>"
        f"<p>One <button>Share</button></p><p class='ad'>{LONG_TEXT}<p>{KEYWORDS}</p><p hidden>No</p><form>{LONG_TEXT}</form>"
        f"<h3>More</h3>{LINKS}</article><section class=comments><article>{LONG_TEXT}</article></section></main><p>{LONG_TEXT}",
        ["Title", "One", KEYWORDS],
    ),
    "markup is removed": (
        "<title>T</title><script>a = '</p><p>x'</script><ARTICLE><p title='a>b'>A&amp;B &lt;i&gt; <b>bo</b>ld"
        "<!-- <p>no --> 1 < 2\n\t&#233;<br>line<br> <br>next<style>p {}</style>",
        ["A&B <i> bold 1 < 2 é line", "next"],
    ),
    "a wrapper named after its layout": (
        f"<div class='page sidebar-left'><div class=sidebar>{LONG_TEXT}!</div><div class=below-header><h1>Title</h1>"
        f"<p>{LONG_TEXT}<p class=ad>{LONG_TEXT}?</div></div><div>Imprint</div>",
        ["Title", LONG_TEXT],
    ),
    "an article named after its tags": (
        f"<article class='tag-social comments-open'><h1>Title</h1><p>Short.<div class=comments>{LONG_TEXT}</div></article>",
        ["Title", "Short."],
    ),
    "a site's title is no article": (
        f"<div id=header><h1>Site</h1></div><div class=comments>{LONG_TEXT}</div>",
        [],
    ),
    "a brief page": (
        f"{LINKS}<div><p>Tekst po polsku.</p></div>",
        ["Tekst po polsku."],
    ),
    "a huge reference": (f"<p>&#{'9' * 5000};", ["�"]),
    "only links": (LINKS, []),
}


@pytest.mark.parametrize(("page", "blocks"), PAGES.values(), ids=PAGES)
def test_extracts_main_text(page, blocks):
    assert extract_page_text(page) == "\n".join(blocks)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &#x",
                "<p>",
                "</p>",
                "<a href",
                "<article>",
                "<!--",
                "<br>",
                "<h2>",
                LONG_TEXT,
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_handles_edge_case_rows_and_large_deeply_nested_page(spark):
    long_page = "<div>" * 20_000 + f"<p>{LONG_TEXT}</p><p>Yes.</p>" * 5000
    rows = [(1, None), (2, ""), (None, "plain"), (None, "plain"), (3, long_page)]
    pages = documents(spark, rows, "page_id long, html string").withColumn(
        "text", lit("replaced")
    )
    extracted_texts = [
        row.text for row in validate_and_collect(extract_main_text(pages), rows)
    ]
    assert extracted_texts == [
        "",
        "",
        "plain",
        "plain",
        "\n".join([LONG_TEXT, "Yes."] * 5000),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
