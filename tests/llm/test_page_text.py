"""Main text of made-up pages: copies of a page, and elements around an article."""

import random
import time

import pytest

from fleetlens.llm import page_text

PAGE = "<body><div>Site name</div><div>{}</div><div>All rights</div></body>"


def texts(spark, rows):
    return {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_copies_lose_the_template_too(spark):
    rows = [(i, f"http://a.org/x/{i}", PAGE.format("Copied text")) for i in range(6)]
    rows += [(6, "http://a.org/y", PAGE.format("Other text")), (7, "http://b.org/1", PAGE.format("Alone")), (8, "http://b.org/2", PAGE.format("Alone"))]
    alone = "Site name Alone All rights"
    assert texts(spark, rows) == {**dict.fromkeys(range(6), "Copied text"), 6: "Other text", 7: alone, 8: alone}


@pytest.mark.parametrize("html, lines", [
    ("<div class='content with-sidebar'><div class=sidebar>Links</div><article>Text</article></div>", ["Text"]),
    ("<div id='header-and-content'><ul><li>Home</ul><main><p>One<p>Two<div class=comments>Nice</div></main></div>", ["One", "Two"]),
    ("<form><nav>Menu</nav><article>Text</article></form>", ["Text"]),
    ("<a href=#a>Skip</a><form><nav>Menu</nav><div>The whole page</div></form>", ["Skip", "The whole page"]),
    ("<div>A text of the page</div><form>Search</form>", ["A text of the page"]),
    ("<article>Text<form>Reply</form></article><div id=comments><article>Nice</article></div>", ["Text"]),
    ("<div class=with-sidebar><article>Text</article><aside><article>Teaser</article></aside></div>", ["Text"]),
    ("<div class=with-sidebar><article>Text</article></div><div id=comments><article class=comment>Nice</article></div>", ["Text"]),
    ("<article><h1 class=header>Title</h1><p class='ad-hoc'>One</p><div class='related-work'>Two</div></article>", ["Title", "One", "Two"]),
    ("<article>Text<div class='ad-slot'>Buy</div><div class='main-text comment-list'>Nice</div></article>", ["Text"]),
    ("<p>Is a <b or not</p><p title='open>Two</p>", ["Is a", "'open>Two"]),
    ("<noscript><article>Enable scripts</article></noscript><nav>Menu</nav>", []),
])
def test_an_article_inside_a_skipped_element_stays(html, lines):
    assert [t for t, _ in page_text.page_lines(f"<html><body>{html}</body></html>")] == lines


def test_shared_lines_are_a_longest_common_subsequence(monkeypatch):
    rng = random.Random(3)
    for bits in (1 << 28, 40):  # the second one halves the pages
        monkeypatch.setattr(page_text, "TABLE_BITS", bits)
        for _ in range(200):
            a, b = (rng.choices("abcd", k=rng.randrange(25)) for _ in range(2))
            table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, x in enumerate(a):
                for j, y in enumerate(b):
                    table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
            found = sorted(page_text.shared_lines(a, b))
            left = iter(b)
            assert len(found) == table[-1][-1] and all(a[i] in left for i in found)


def test_large_pages_take_seconds():
    start = time.process_time()
    cells = page_text.page_lines("<table><tr>" + "<td>0" * 50_000 + "</table>")
    assert len(cells) == 50_000 and len(page_text.shared_lines(cells, [*cells[:-1], "x"])) == 49_999
    for html in ("<a " * 100_000, "<a '" * 100_001, "<div>" * 50_000 + "</i>" * 50_000, "<!" * 100_000):
        page_text.page_lines(html)
    assert time.process_time() - start < 20
