"""Whole articles of pages laid out in many ways; the pages are made up."""

import pytest

from seasonvault.llm.extraction import extracted_pages, main_text

PARTS = [
    "<h1>First title</h1>", "<p>The first paragraph is long enough, has marks, and says something.</p>",
    "<blockquote>A quotation stands here.</blockquote>", "<p>The second paragraph, also long, goes on with the matter. It ends.</p>",
    "<ul><li>One item</li><li>Another item</li></ul>", "<table><caption>A table</caption><tr><td>Cell one</td><td>Cell two</td></tr></table>",
    "<pre>some = code()</pre>", "<figure><img src=a.png><figcaption>What it shows</figcaption></figure>",
    "<p>The third paragraph, long as well, closes the article, with thanks to all.</p>",
    "<h2>Sources</h2>", "<ul><li><a href=/a>Source one</a></li><li><a href=/b>Source two</a></li></ul>",
]
TEXT = [
    "First title", "The first paragraph is long enough, has marks, and says something.", "A quotation stands here.",
    "The second paragraph, also long, goes on with the matter. It ends.", "One item", "Another item", "A table", "Cell one", "Cell two",
    "some = code()", "What it shows", "The third paragraph, long as well, closes the article, with thanks to all.",
    "Sources", "Source one", "Source two",
]
AROUND = (
    "<!DOCTYPE html><html><head><title>T</title></head><body><header><a href=/>Site</a></header>"
    "<nav><ul><li><a href=/x>News</a></li><li><a href=/y>Sport</a></li></ul></nav>{}"
    "<div class='sidebar'><p>Read this too, it is long, and it has marks.</p></div>"
    "<div id=comments><p>I do not agree, said a reader, at some length. Not at all.</p></div><footer>Legal notes.</footer></body></html>"
)


@pytest.mark.parametrize("element", [
    "article", "main", "div", 'div class="content has-sidebar"', 'div class="post social"', "div class=with-sidebar", "section id=story",
])
def test_article_is_whole_and_alone(element):
    page = AROUND.format(f"<{element}>{''.join(PARTS)}</{element.split()[0]}>")
    assert main_text(page).split("\n") == TEXT


def test_names_of_surroundings_still_count():
    for name in ("comments", "post-comments", "entry-footer", "cookie-notice", "social", "ad", "widget sidebar"):
        page = AROUND.format(f"<article>{''.join(PARTS)}<div class='{name}'><p>Not of the article, yet long, with marks.</p></div></article>")
        assert main_text(page).split("\n") == TEXT, name


def test_pages_in_spark(spark):
    long = "<article>" + "<p>Word after word, and so on.</p>" * 30_000 + "</article>"
    rows = [(1, "u", AROUND.format("<article>" + "".join(PARTS) + "</article>"), "x"), (2, None, None, "y"), (2, "v", "", "y"), (None, "w", long, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {(r.page_id, r.url): r.text for r in extracted_pages(pages).collect()}
    assert found == {(1, "u"): "\n".join(TEXT), (2, None): "", (2, "v"): "", (None, "w"): "\n".join(["Word after word, and so on."] * 30_000)}
    assert extracted_pages(pages.limit(0)).count() == 0
