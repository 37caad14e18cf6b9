"""Link and text extraction on pages written here, including broken markup."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators.html import html_detail, html_links, page_detail, page_links


def test_links_in_order_with_nested_text():
    html = '<a href="/1"><span>A</span>\n  <em>B</em> </a><a HREF="/2">C&nbsp;</a><a href>empty</a>'
    assert page_links(html) == (["/1", "/2", ""], ["AB", "C", "empty"])


def test_unclosed_link_ends_with_its_parent():
    html = '<ul><li><a href="/1">one</li><li>outside</li></ul><a href="/2">two'
    assert page_links(html) == (["/1", "/2"], ["one", "two"])


def test_end_tag_without_open_element_is_ignored():
    assert page_links('<a href="/1">x</b>y</a>z') == (["/1"], ["xy"])


def test_script_style_and_comments_hold_no_links_or_text():
    html = ('<style>a{}</style><script>document.write("<a href=\\"/s\\">s</a>")</script>'
            '<!-- <a href="/c">c</a> --><a href="/1">keep<!-- gone --><script>x</script></a>')
    assert page_links(html) == (["/1"], ["keep"])


def test_first_main_wins_even_when_empty_and_time_anywhere():
    html = ("<!DOCTYPE html><html><head><title>T</title></head><body>top<main></main>"
            "<article><p>A</p></article><footer><time>3 May 2024</time></footer></body></html>")
    assert page_detail(html) == ("", "3 May 2024")


def test_body_text_joined_by_newlines_with_entities_and_void_tags():
    html = "<body>  Caf&eacute; <br> brûlée&#8217;s<img src=x><p>\u00a0</p>line &lt;2&gt;</body>"
    assert page_detail(html) == ("Café\nbrûlée’s\nline <2>", None)


def test_time_datetime_attribute_kept_exactly():
    assert page_detail('<time datetime=" 2024-03-12T23:30:00-11:00">x</time>') == ("", " 2024-03-12T23:30:00-11:00")
    assert page_detail("<time datetime>x</time><body>b</body>") == ("b", "")


def test_broken_markup_does_not_raise():
    full_text, published = page_detail("<body><p>unterminated <b attr='x")
    assert full_text.startswith("unterminated") and published is None
    assert page_links("<<a href='/x'>>>") == (["/x"], [">>"])


def test_pages_reach_python_in_small_batches(spark):
    """An Arrow batch would hold thousands of whole pages."""
    pages = spark.range(3).select(F.concat(F.lit("<main>a</main>"), "id").alias("html"))
    for column in (html_detail(F.col("html")), html_links(F.col("html"))):
        plan = pages.select(column)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
