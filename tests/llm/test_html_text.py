"""Tests for HTML-to-text rendering, using small pages with hand-written expected output."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillframe.llm import queries
from tillframe.llm.html_text import extract_text, render_html

RENDER_CASES = {
    "<title>T</title><style>p{}</style><script>x='</p>'</script><!-- <p>c -->plain": "plain",
    "<h1>A</h1><p>b\n  c<b>d</b> <i>e</i><p>f<br>g<div>h</div><div>i</div>": "A\n\nb cd e\n\nf\ng\n\nh\ni",
    "a &amp; b &lt;p&gt; &#233;&nbsp;x < y <a title='>' href=/x/>z</a>": "a & b <p> é\u00a0x < y z",
    "<p hidden>a<p style='color:red; DISPLAY: none'>b<p>c<template><p>d</template>": "c",
    "<div style=visibility:hidden>a<b style=visibility:visible>b</b>c</div>": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<input type=hidden value=a><input type=submit value=Go><svg><title/><text>b</text></svg>": "Go b",
    "x<pre>\n a  b\n\n  c\n</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "<ul><li>a<ol start=9><li>b<li hidden>x<li>c<br>d</ol><li>e</ul>f": "- a\n  9. b\n  10. c\n      d\n- e\n\nf",
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<ol type=a start=26><li>a<li>b<li type=I value=1994>c<li value=0>d</ol>": "z. a\naa. b\nMCMXCIV. c\n0. d",
    "<style>nav ul{list-style:none}</style><nav><ul><li>a</ul></nav><ul><li>b</ul>": "a\n\n- b",
    "<style>i{display:block}.c{white-space:pre}</style>a<i>b</i><u class=c>c  d</u>": "a\nb\nc  d",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a": "a",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>": "a\n    b\nc\n\n    d\n\n    e",
    "<table><th>Item<th>Qty<tr><td>Tea<td align=right>7<tr><td>日本茶<td>12</table>": "Item    Qty\nTea       7\n日本茶  12",
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<br>c<td>d</table>": "a  wide cell\n   b  d\n   c",
    "<table><caption>C</caption><tfoot><td>f<tbody><td>b<tr hidden><td>x</table>after": "C\nb\nf\n\nafter",
    "<table>stray<td><table><td>a<td>b</table><td>c</table>": "stray\na  b  c",
    "<b hidden><p>a</b></p>b</span></div><td>c<p class='open": "b c",
}
STYLED_PAGE = """<div class="box wide"><p id=first class=note>a</p><section><p class=note>b</p></section></div>
<p data-role=ad>c</p><p class=Note style="display: block">d</p>"""
# Maps each stylesheet to the words of STYLED_PAGE that remain visible.
STYLESHEET_CASES = {
    ".note { color: red; DISPLAY: none }": "c d",
    ".box.wide > p, [data-role='ad'] {display:none}": "b d",
    "html body DIV section p {visibility:hidden} .box.narrow p, section > div p {display:none}": "a c d",
    "#first {display:block} .note {display:none}": "a c d",
    ".note {display:none} .note {display:block} p {display:none}": "a b d",
    "p {display:none !important} #first {display:block}": "",
    "@media print {p {display:none}} @media (max-width: 600px) {p {display:none}}": "a b c d",
    "@import 'x.css'; @media only screen and (min-width: 40em), print {#first {display:none}}": "b c d",
    "/* p {display:none} */ p:hover, p + p, :is(b, p, i), p > {display:none} body {display:none}": "a b c d",
    "p::after {content: '}'} } [data-role] {display:none": "a b d",
}
TAGS = "p div b a li ul ol table tr td th tbody caption pre dd br h1 option blockquote".split()


@pytest.mark.parametrize(("html", "text"), RENDER_CASES.items())
def test_renders_expected_text(html, text):
    assert render_html(html) == text


@pytest.mark.parametrize(("sheet", "words"), STYLESHEET_CASES.items())
def test_stylesheet_visibility_matches_browser_behaviour(sheet, words):
    assert render_html(f"{STYLED_PAGE}<style>{sheet}</style>").split() == words.split()


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"{}()[]>,;*'\" ",
                "p",
                ".note",
                "/*",
                "*/",
                "@media ",
                "display:none",
                "=",
            ]
        )
    )
)
def test_malformed_stylesheet_never_adds_text(css_fragments):
    assert set(
        render_html(f"<style>{''.join(css_fragments)}</style>{STYLED_PAGE}").split()
    ) <= set("abcd")


@settings(max_examples=500)
@given(st.lists(st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS))))
def test_arbitrary_nesting_preserves_all_words(tags):
    html = "".join(
        f"{prefix}{tag}> w{index} " for index, (prefix, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render_html(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<blockquote>", "<b>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render_html(f"{opening}x " * 3000).count("x") == 3000


def test_deep_misnesting_preserves_all_text():
    assert render_html(f"{'<b>' * 20}<div>x{'</b>' * 20}" * 300).count("x") == 300


def test_extract_text_handles_edge_case_pages(spark):
    long_page, oversized_char_ref = "<p>word" * 50_000, "&#" + "9" * 5000
    pages = [
        (1, None, "old"),
        (2, "", "old"),
        *[(None, "<p>a", None)] * 2,
        (3, long_page, ""),
        (4, oversized_char_ref, ""),
    ]
    rows = extract_text(
        spark.createDataFrame(pages, "page_id long, html string, text string")
    ).collect()
    assert rows == [
        (1, ""),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "\n\n".join(["word"] * 50_000)),
        (4, "\ufffd"),
    ]


def test_preserves_all_body_words_in_sample_pages(spark, sample_dir):
    text_by_page_id = {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        body = unescape(re.sub(r"<[^>]*>", " ", page["html"].partition("<body>")[2]))
        assert (
            re.sub(r"(?m)^- ", "", text_by_page_id[page["page_id"]]).split()
            == body.split()
        )
