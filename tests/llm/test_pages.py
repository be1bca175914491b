"""Reading the article of pages with misleading names, repeated pages and broken markup."""

import time

import pytest

from cvelake.llm.pages import extract_pages, read_page


@pytest.mark.parametrize("name", ["no-sidebar", "content-sidebar-wrap", "related-work", "comments", "sidebar"])
def test_a_wrapper_keeps_its_article(name):
    page = f'<body><nav>menu</nav><div class="{name}"><p>The text.</p><div class="ad">Buy this</div></div></body>'
    assert read_page(page)[0] == ["The text."]


@pytest.mark.parametrize("name", ["sidebar", "ad", "ads-top", "site-footer", "cookie-notice", "related-posts", "comment-list"])
def test_asides_are_left_out(name):
    assert read_page(f'<p>The text.</p><div class="{name}">{"Something else. " * 20}</div>')[0] == ["The text."]


def test_broken_markup_takes_linear_time():
    for piece in ("<a ", '<a b="', "<a b='c", "<!x ", "</", "<a b=>"):
        begun = time.time()
        read_page("<p>text</p>" + piece * 100_000)
        assert time.time() - begun < 5, piece
    assert read_page('''<p title='a > b' data="<b>">don't <i x>stop</i> 1 < 2</p>''')[0] == ["don't stop 1 < 2"]


def test_repeated_pages_change_nothing(spark):
    """Made-up pages of one host; two of six share a paragraph."""
    html = ["<main><p>Own text number {}.</p>{}</main>".format(i, "<p>Shared by two pages only.</p>" if i < 2 else "")
            for i in range(6)]
    once = [(i, f"http://h.example/{i}", h) for i, h in enumerate(html)]
    twice = once + [(i + 10, url, h) for i, url, h in once]
    texts = []
    for rows in (once, twice):
        found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
        texts.append({r["page_id"] % 10: r["text"] for r in found.collect()})
    assert texts[0] == texts[1] and "Shared" in texts[0][0]
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_pages(nothing).count() == 0
