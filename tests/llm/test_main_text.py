"""Articles extracted from made-up pages of several layouts."""

from __future__ import annotations

import tracemalloc

import pytest

from salescope.llm.main_text import best_container, extract_main_text, host_paths, parse, text_within

PAGES = "page_id bigint, url string, html string"
WORDS = "Some words, enough of them to count as a sentence of an article. "


def article(page):
    parsed = parse(page)
    path = best_container(parsed)
    return text_within(parsed, path) if path else ""


@pytest.mark.parametrize(
    "before, after",
    [
        ("<nav><ul><li>Menu</li></ul></nav><article>", "</article><footer>&copy; x</footer>"),
        ('<header><h1>Site</h1></header><div class="post-12 content">', '</div><div class="sidebar">Links</div>'),
        ('<div id="cookie-notice">Accept</div><main>', '<section id="comments"><p>Nice!</p></section></main>'),
        ("<div><div class=main-content>", "<form><p>Name <input></p></form><aside>More</aside></div></div>"),
        ('<table><tr><td class="menu">Menu<td>', "</table>"),
        ('<div class="has-sidebar"><div role="main">', '<div class="ad">Buy</div></div></div>'),
    ],
)
def test_layouts(before, after):
    body = f"<h2>Title</h2><p>{WORDS}<p>Tom &amp; <b>Je</b>rry&nbsp;\n met<br>here<ul><li>{WORDS}<li>two</ul>"
    page = f"<html><head><title>T</title><script>var a='</p>';</script></head><body>{before}{body}{after}</body></html>"
    expected = ["Title", WORDS.strip(), "Tom & Jerry met here", WORDS.strip(), "two"]
    assert article(page).split("\n") == expected


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<main>", "</main>"), ("<div role=main>", "</div>")])
def test_title_lead_and_sections_beside_the_container(table, start, end):
    inner = f"<div class='entry-content'><p>{WORDS * 9}</p></div>"
    body = f"{start}<h1>Title</h1><p>Lead</p>{inner}<div class=sharing>Share</div><section><p>More</p></section>{end}"
    page = f"<body><div class=teaser><p>Other</p></div>{body}<p>Imprint</p></body>"
    expected = ["Title", "Lead", (WORDS * 9).strip(), "More"]
    got = extract_main_text(table([(i, f"http://h.org/{i}", page) for i in range(3)], PAGES)).collect()
    assert [r.text.split("\n") for r in got] == [expected] * 3


def test_broken_markup():
    assert article("<p>a < b and <b>c<p>d <!-- e") == "a < b and c\nd"
    assert article("<div title='a>b'>x</div><script>never closed <p>y") == "x"
    assert article("plain text") == "plain text"
    assert article("") == ""
    assert article("<" * 5000 + "x") != ""
    assert article("<div>" * 3000 + "deep").startswith("deep")


def test_pages_of_a_host_agree(table):
    """A long link-free sidebar without a telling class wins on one short page, but not on the host."""
    page = lambda text, side: f"<body><div class=a{len(text)}><p>{text}</p></div><div class=b><p>{side}</p></div></body>"
    rows = [(i, f"http://h.org/{i}", page(WORDS * n, "side " * 30)) for i, n in enumerate([9, 8, 7, 1])]
    rows += [(10, "https://Other.org:80/x", page("alone " * 9, "s"))]
    votes = {r.host: r.path for r in host_paths(table(rows, PAGES)).collect()}
    assert votes == {"h.org": "html>body>div.a#", "other.org": "html>body>div.a#"}
    got = {r.page_id: r.text for r in extract_main_text(table(rows, PAGES)).collect()}
    assert got == {i: (WORDS * n).strip() for i, n in enumerate([9, 8, 7, 1])} | {10: ("alone " * 9).strip()}


def test_odd_rows(table):
    rows = [(1, None, "<p>a</p>", "z"), (1, None, "<p>a</p>", "z"), (2, "no url", None, "z"), (None, "http://a/", "", "z")]
    got = extract_main_text(table(rows, PAGES + ", text string"))
    assert got.columns == ["page_id", "url", "html", "text"]
    assert sorted((str(r.page_id), r.text) for r in got.collect()) == [("1", "a"), ("1", "a"), ("2", ""), ("None", "")]
    assert extract_main_text(table([], PAGES)).count() == 0


def test_names_that_tell_the_subject():
    """Names made from a post's category or a heading's text mark no noise; those of page parts do."""
    parts = [
        f'<p class="lead">{WORDS}</p>',
        '<h2 id="related-work">Related work</h2><p>One.</p>',
        '<section id="search-methods"><h2 id="comments">Comments</h2><p>Two.</p></section>',
        '<div class="social-science"><p>Three.</p></div>',
        '<div class="related-posts"><p>x</p></div><div class="ad-box left">x</div><section id="comments">x</section>',
        '<div class="social-share-buttons">x</div><nav>x</nav><div class="widget-3">x</div>',
    ]
    expected = [WORDS.strip(), "Related work", "One.", "Comments", "Two.", "Three."]
    for start, end in (("article", "article"), ("main", "main"), ('div role="main"', "div")):
        page = f'<body><div class="site-menu">x</div><{start} class="post category-social">{"".join(parts)}</{end}></body>'
        assert article(page).split("\n") == expected
    assert article(f'<body><section id="search-methods"><p>{WORDS}</p></section></body>') == WORDS.strip()


def test_deep_pages_take_room_in_proportion():
    def peak(depth):
        tracemalloc.start()
        assert len(article("<div class=x>text " * depth).split("\n")) == depth
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size

    assert peak(8000) < 6 * peak(2000)
