"""Main texts of pages made up for the test."""

from __future__ import annotations

import pytest

from orderlake.llm.page_text import blocks, main_texts, parsed

PAGE = """<!DOCTYPE html><html><head><title>T {i}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/{i}">menu {i}</a></li></ul></nav><!-- ad <p>x</p> --><div class="ad">buy {i}</div>
<{box}><h1>Title&nbsp;{i}</h1><p>All rights <b>res</b>erved.<p>Fish &amp; chips<br>{i}
 again</p><div id="comments"><div>me</div> too {i}</div><p>End {i}</p></{box}><footer>&copy; {i}</footer></body></html>"""


def test_template_and_furniture_go(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i=i, box="article" if i % 2 else "div")) for i in range(12)]
    rows += [(90, "https://b.example/", PAGE.format(i=90, box="article")), (91, None, None), (92, "x", ""), (None, "x", "plain  <i>te</i>xt &lt;")]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    same = lambda i: f"Title {i} Fish & chips {i} again End {i}"
    pattern_box = {i: found[i] for i in range(0, 12, 2)}
    assert pattern_box == {i: same(i) for i in pattern_box}
    assert all(found[i].replace("All rights reserved. ", "") == same(i) for i in range(1, 12, 2))
    assert found[90] == "Title 90 All rights reserved. Fish & chips 90 again End 90"
    assert (found[91], found[92], found[None]) == ("", "", "plain text <")


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def text_of(page):
    return " ".join(b.text for b in blocks(parsed(page)))


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article class="post no-sidebar"><p>kept</p></article>', "kept"),
        ('<div class="post comments-open"><p>kept</p></div>', "kept"),
        ('<article><p class="notice">gone<p>kept</article>', "kept"),
        ('<article><ul><li class="share">gone<li>kept<ul><li>inner</ul></ul><p>end</article>', "kept inner end"),
        ('<article><p title="The hidden coast">kept</p><p hidden>gone</p><p style="display: none">gone</p></article>', "kept"),
        ('<main><section id="related-work"><p>kept</p></section></main>', "kept"),
        ("<main><p>lead</p><article><p>kept</p></article></main><p>gone</p>", "lead kept"),
        ('<div class="site-footer">gone</div><div id="cookie_banner"><div>gone</div></div><p>kept', "kept"),
        ("<article><header><h1>kept</h1></header><form><p>gone</form><table><tr><td>a<td>b<tr><td>c</table>", "kept a b c"),
        ("<div>" * 1200 + "deep" + "</div>" * 1200, "deep"),
        ("</div></p><p>a</b>b</i>", "ab"),
    ],
)
def test_only_furniture_goes(page, text):
    assert text_of(page) == text


def pages_of(spark, pages):
    rows = [(i, f"https://h{host}.example/{i}", page) for i, (host, page) in enumerate(pages)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found)]


def test_constant_blocks_go_without_any_class_name(spark):
    """Hosts of two pages to many, some with a stub page, pages in deep elements and copies of a page."""
    page = lambda i: "<div>" * 300 + f"<section><h2>Title {i}</h2><p>Read the terms of this site.</p><p>Text {i} that is new</p></section><p>Made by us."
    hosts = [(n, n * 100 + i) for n in (2, 4, 8, 70) for i in range(n)]
    stubs = [(8, "<div>" * 300 + "<section><p>Read the terms of this site.</p></section>")]
    got = pages_of(spark, [(n, page(i)) for n, i in hosts] + stubs)
    assert got == [f"Title {i} Text {i} that is new" for _, i in hosts] + [""]

    copies = ["<p>The same story</p><p>Told in full</p>"] * 3 + ["<p>Another story</p>"]
    assert pages_of(spark, [(1, c) for c in copies]) == ["The same story Told in full"] * 3 + ["Another story"]
