"""Main text of small pages made up for the tests."""

from __future__ import annotations

import pytest

from engagekit.llm.page_text import Page, main_text

SCHEMA = "page_id long, url string, html string, text string, _host string"


@pytest.mark.parametrize("markup, text", [
    ("<nav>menu</nav><article><h1>T &amp; t</h1><p>one<p>t<b>w</b>o <br>three</article><footer>f</footer>",
     "T & t\n\none\n\ntwo three"),
    ("<body><header>Site</header><div class='cookie-notice'>ok?</div><div><ul><li>a<li>b</ul>c</div>", "a\n\nb\n\nc"),
    ("<main><p>text</p><section id=comments><p>nice!</p></section><form>mail</form></main><p>outside", "text"),
    ("<p title='a>b'>x</p><script>var t = '</p><p>no';</script><!-- <p>no</p> --><style>p{}</style>y", "x\n\ny"),
    ("<article><header><h1>Title</h1></header><p>5 < 6 &lt; 7&nbsp;\n 8</p><aside>see also</aside><p>cut &am", "Title\n\n5 < 6 < 7 8\n\ncut &am"),
    ("<main class='with-sidebar'><p>a</p></main>", "a"), ("<article class=social-post>a</article>", "a"),
    ("<div class='content-sidebar-wrap'>menu<article><p>a</p><div class=share>tell</div></article></div>", "a"),
    ("<article><h2 class='article-header'>T</h2><div class=header><p>by me</p></div>a</article>", "T\n\nby me\n\na"),
    ("<h2 class='page-header'>T</h2><p>a</p>", "T\n\na"),
    ("<p>a <span class='ad'>buy <span>this</span> now</span>b <a class=x>c</a></p>", "a b c"),
    ("<p>a <span class=ad>buy</p><p>b</p>", "a\n\nb"),
    ("<p>a <a title=\"5\" tall\">b</a> c <i title='d\">e</i></p><p title=\"x>f</p>", "a b c e\n\nf"),
    ("<article>a<section id=comments><article><p>nice</p></article></section></article>", "a"),
    ("<article>a</article><div id='comments'><article>nice</article></div>", "a"),
    ("plain", "plain"), ("", ""), ("<p></p></div></p>", ""), ("<p>a</p><p cla", "a"),
])
def test_rules(markup, text):
    assert Page(markup).text(set()) == text


def test_templates_of_a_site_go_and_repeated_passages_stay(spark):
    def page(i):
        return (f"<div><div>Our <b>offers</b></div><p>Welcome</p></div><article><p>Same passage</p><p>Own {i}</p>"
                f"<div>Read more here</div></article>")

    bare = [f"<div><div>Site name</div><p>Page {i}</p></div>" for i in range(8)]
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(8)]
    rows += [(20 + i, f"https://B.example:80/{i}", m) for i, m in enumerate(bare)]
    rows += [(40, "http://c.example/", bare[0]), (41, None, None), (42, "http://a.example/x", "")]
    docs = spark.createDataFrame([(*r, "old", "h") for r in rows + rows[:2]], SCHEMA)
    found = main_text(docs)
    assert found.columns == [*docs.columns, "text_"]
    texts = {r.page_id: r.text_ for r in found.collect()}
    assert found.count() == len(rows) + 2
    assert [texts[i] for i in range(8)] == [f"Same passage\n\nOwn {i}" for i in range(8)]
    assert [texts[20 + i] for i in range(8)] == [f"Page {i}" for i in range(8)]
    assert texts[40] == "Site name\n\nPage 0" and texts[41] == texts[42] == ""


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).collect() == []
