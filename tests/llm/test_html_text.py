"""Tests for HTML-to-text rendering: implied tags, visibility and layout, against hand-written expected output."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.html_text import render_pages
from aislewise.llm.kernels.html_layout import render
from aislewise.llm.kernels.html_tree import parse
from tests.support import to_sorted_tuples

HTML_TO_TEXT_CASES = {
    "<h1>Tea</h1><p>Red\n  and <b>bl</b>ack<p>White<div>Pots</div>Cups": "Tea\n\nRed and black\n\nWhite\n\nPots\nCups",
    "<div><div>a</div></div><div> b <br> c<br><br>d</div>": "a\nb\nc\n\nd",
    "<head><title>no</title><style>p{}</style><body>yes<script>'</p><!--'</script><!-- no <p> -->!": "yes!",
    "a<span hidden>no<b>no</b></span><i style='color:red; DISPLAY: none'>no</i>b": "ab",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>": "yes",
    "<p hidden>no<p>yes<ul><li hidden>no<li>yes</ul>": "yes\n\n* yes",
    "<details><summary>More</summary>no<p>no</details><details open>yes</details><dialog>no</dialog>": "More\nyes",
    "<template><table><td>no</template>yes<noscript>no</noscript>": "yes",
    "<span style=display:block>a</span>b<div style=display:inline>c</div>": "a\nbc",
    "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=3>e</ol><li><p>f</ul>g": (
        "* a\n  9. b\n     c\n  10. d\n  3. e\n\n* f\n\ng"
    ),
    "<ol reversed type=I><li>x<li>y</ol><ol type=a start=26><li>x<li>y</ol>": "II. x\nI. y\n\nz. x\naa. y",
    "<ol type=i start=1949><li>x<li value=0>y": "mcmxlix. x\n0. y",
    "<style>.ad, P#top { DISPLAY: none } /* b {display:none} */</style><p id=top>no<p class='x ad'>no<p><b>yes": "yes",
    "<style>#on{display:block} .off{display:none}</style><p class=off id=on>a<p class=off style=display:block>b": (
        "a\n\nb"
    ),
    "<style>.off{display:none!important} .off,.on{display:block}</style><p class='off on'>no<p>yes": "yes",
    "<style>.tab{display:none} .tabs > .tab.on{display:block}</style><p class=tab>no<p class='tab on'>yes": "yes",
    "<style>@media print{b{display:none}}</style><style media=print>i{display:none}</style><b>y</b><i>es": "yes",
    "<template><style>p{display:none}</style></template><p>yes": "yes",
    "<table><td>Tea<td align=right>7<tr><td style=text-align:right>a<td align=right>120": "Tea    7\n  a  120",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "x<pre>\nif a:\n    <b>b</b>\n\nc</pre>y": "x\n\nif a:\n    b\n\nc\n\ny",
    "<table><tr><th>Tea<th>Price<tr><td>Lapsang<td>12<tr><td><td>7</table>": "Tea      Price\nLapsang  12\n         7",
    "<table><td>绿茶<td>1<tr><td>tea<td>2</table>": "绿茶  1\ntea   2",
    "<table><caption>C</caption>stray<td>a<br>bb<td>c</table>": "C\nstray\na   c\nbb",
    "<table><td colspan=2>wide cell<td>x<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e": (
        "wide cell  x\na  b       c\n   d       e"
    ),
    "<table><td><table><td>a<td>b</table><td>c</table>d": "a  b  c\n\nd",
    "<b>a<p>b</b>c</p>d</p>e": "a\n\nbc\n\nd\n\ne",
    "1 < 2 &amp; <a title='>' href=x>3&gt;2</a> &copy &#x41;&nbsp;B <b": "1 < 2 & 3>2 © A\u00a0B",
    "Find<input placeholder=tea><input type=submit value='Go &gt;'><input type=HIDDEN value=no>": "Find tea Go >",
    "<input type=password value=no><input type=radio value=no>yes<input hidden value=no><input>": "yes",
    "<p style=white-space:pre-line>a   b \n  <b>c\n\nd</b><p>e\nf": "a b\nc\n\nd\n\ne f",
    "<pre><i style=white-space:inherit>a  b</i></pre><p style=visibility:hidden><i style=visibility:unset>no": "a  b",
    "<svg><title/><desc>no</desc><text>yes</text></svg>": "yes",
}
TAGS = "<p> </p> <ul> </ul> <li> <table> </table> <tr> <td> </td> <b> </b> <pre> <br> <h1> </h2> <caption> <dd>".split()
ADVERSARIAL_FRAGMENTS = [
    "<div>x",
    "<table><td>x",
    "<ul><li>x",
    "<b a='>x'>x",
    "<td colspan=999>x",
    "x<!-->&#9",
]


@pytest.mark.parametrize(("html", "text"), HTML_TO_TEXT_CASES.items())
def test_renders_expected_text(html, text):
    assert render(parse(html)) == text


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TAGS), max_size=40))
def test_any_tag_order_renders_text_exactly_once(tags):
    html = "".join(f"{tag}w{index}w" for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render(parse(html))))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit", [*ADVERSARIAL_FRAGMENTS, "<style>b,,{display:block}}{{/*</style><b>x"]
)
def test_adversarial_markup_preserves_text_with_bounded_output_size(unit):
    text = render(parse("<table><td>" + unit * 3_000))
    assert text.count("x") == 3_000 and len(text) < 500 * 3_000


def test_keeps_edge_case_rows_and_replaces_conflicting_column(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<p>long " * 200_000 + "&#" + "9" * 5_000),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").selectExpr(
        "*", "1 AS TEXT", "2 AS annotation"
    )
    long_text = "long\n\n" * 199_999 + "long \N{REPLACEMENT CHARACTER}"
    expected = [
        (None, "a", 2),
        (None, "a", 2),
        (1, "", 2),
        (2, "", 2),
        (3, long_text, 2),
    ]
    assert to_sorted_tuples(render_pages(pages).drop("html")) == expected
