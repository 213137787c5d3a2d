"""Tests for HTML text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.html_extraction import extract_main_text, extract_article_text
from tests.helpers import rows
from tests.llm.corpora import documents

FIRST_PARAGRAPH = "The valley floods each spring, and the farmers, who know it well, move their herds uphill."
SECOND_PARAGRAPH = (
    "By June the water has gone, leaving silt, reeds and a great many frogs behind."
)
LINKS = "".join(
    f'<li><a href="/{n}">Section number {n}, with commas, and more</a>'
    for n in range(8)
)
COMMENT_HTML = (
    "<p>I, for one, disagree, at length, and will say so again, and again, and again, for ever.</p>"
    * 9
)

PAGES = {
    "semantic tags": (
        f"<header>Site</header><nav><ul>{LINKS}</ul></nav><article><header><h1>Floods</h1></header><p>{FIRST_PARAGRAPH}"
        f"<aside>Also</aside><p>{SECOND_PARAGRAPH}<footer>Tags</footer></article><p>Stray words.</p><footer>(c)</footer>",
        f"Floods {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "class names": (
        f'<div class="page has-sidebar"><div class="cookieNotice">{COMMENT_HTML}</div><div class="post"><p>{FIRST_PARAGRAPH}</p>'
        f'<div class="ad">Buy</div><p>{SECOND_PARAGRAPH}</p></div><div id="comments">{COMMENT_HTML}</div></div>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div><h2>Floods</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<ul>{LINKS}</ul></div><div>Since 1999</div>",
        f"Floods {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "bare divisions": (
        f"<div><ul>{LINKS}</ul></div><div>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</div><div>Since 1999</div>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "divisions as paragraphs": (
        f"<div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div><div>Imprint</div>",
        f"{FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}",
    ),
    "siblings": (
        f"<h1>Floods</h1><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div><div><ul>{LINKS}</ul></div><div><p>{SECOND_PARAGRAPH}</div>",
        f"Floods {FIRST_PARAGRAPH} {FIRST_PARAGRAPH} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "lists, tables and links in the article": (
        f'<article><p>{FIRST_PARAGRAPH}<ul><li>a<li>b</ul><table><tr><td>1<td>2</table><p>See <a href="x">the map</a>.</article>',
        f"{FIRST_PARAGRAPH} a b 1 2 See the map.",
    ),
    "markup, references and white space": (
        "<title>T</title><script>s='</p><p>no'</script><style>p{}</style><!-- <p>no --><p> W<b>ate</b>r\n\t&amp;"
        " &#x1F600;&nbsp;&lt;i&gt; <span hidden>no</span><form><p>Sign up</form>",
        "Water & 😀 <i>",
    ),
    "a page inside a form": (
        f"<form><label>Search</label><article><p>{FIRST_PARAGRAPH}</article></form>",
        FIRST_PARAGRAPH,
    ),
    "a misleading wrapper": (
        f'<div class="content-sidebar"><div><h1>Floods</h1><p>{FIRST_PARAGRAPH}<h2 id="social-cost">Cost</h2><p>{SECOND_PARAGRAPH}</div>'
        '<div class="sidebar">Also</div></div><div>Imprint</div>',
        f"Floods {FIRST_PARAGRAPH} Cost {SECOND_PARAGRAPH}",
    ),
    "an unclosed menu": (
        f"<nav><ul>{LINKS}</ul><article><h1>Floods</h1><p>{FIRST_PARAGRAPH}</article>",
        f"Floods {FIRST_PARAGRAPH}",
    ),
    "comments without a class": (
        f"<article><p>{FIRST_PARAGRAPH}<article>{COMMENT_HTML}</article><section><h3>9 Comments</h3>{COMMENT_HTML}</section></article>",
        FIRST_PARAGRAPH,
    ),
    "sections with wrappers": (
        f"<div><section><h2>A</h2><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div></section><section><h2>B</h2><div><p>{SECOND_PARAGRAPH}</div></section>"
        f"</div><ul>{LINKS}</ul><p>Imprint",
        f"A {FIRST_PARAGRAPH} {FIRST_PARAGRAPH} B {SECOND_PARAGRAPH}",
    ),
    "a short article": (
        f"<article><h1>Floods</h1><p>{FIRST_PARAGRAPH}</article><div>{COMMENT_HTML}</div>",
        f"Floods {FIRST_PARAGRAPH}",
    ),
    "plain text": ("just words", "just words"),
    "only furniture": (
        f"<ul>{LINKS}</ul><form><p>{FIRST_PARAGRAPH}</form><footer>{SECOND_PARAGRAPH}</footer>",
        "",
    ),
    "deep nesting": ("<div><span>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "very long": (
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
        " ".join([FIRST_PARAGRAPH] * 20_000),
    ),
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text(layout):
    html, expected = PAGES[layout]
    assert extract_article_text(html) == expected


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <!-- & &# ; p div li td a svg <p> </p> <h1> <div> x 9".split()
        )
    )
)
def test_malformed_html_never_raises(fragments):
    text = extract_article_text("".join(fragments) + "&#" + "9" * 5000)
    assert text == text.strip()


def test_handles_edge_case_rows(spark):
    records = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀é"),
        (None, "u", "<p>😀é"),
    ]
    pages = documents(spark, records, "page_id long, url string, html string")
    assert rows(extract_main_text(pages)) == {
        (1, None, "", 0): 1,
        (2, "u", "", 0): 1,
        (None, "u", "😀é", 2): 2,
    }
