"""Property tests of the page parsers on generated markup."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from larder.operators.html import page_detail, page_links
from larder.operators.pdf import _pages_or_error

PIECES = [
    "<a href='/food-recalls/recall-alert/x'>", "<a href=\"/y\">", "<a>", "</a>", "<main>", "</main>",
    "<article>", "</article>", "<body>", "</body>", "<p>", "</p>", "<br>", "<script>", "</script>",
    "<style>", "</style>", "<!--", "-->", "<time datetime='2024-01-02'>", "<time>", "</time>",
    "&amp;", "&nbsp;", "&#8211;", "text", " ", "\n", "–", "é", "<", ">", "&", "\"", "'",
]

markup = st.lists(st.sampled_from(PIECES), max_size=60).map("".join)


@settings(max_examples=300, deadline=None)
@given(markup)
def test_parsers_never_raise_and_agree_with_themselves(html):
    hrefs, titles = page_links(html)
    assert len(hrefs) == len(titles)
    assert all(t == t.strip() for t in titles)
    full_text, published = page_detail(html)
    assert isinstance(full_text, str)
    assert full_text == full_text.strip()
    assert published is None or isinstance(published, str)
    assert (hrefs, titles) == page_links(html)


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=400))
def test_pdf_reader_never_raises(data):
    pages, error = _pages_or_error(b"%PDF-1.4\n" + data)
    assert isinstance(pages, list) and (error is None or error)
