"""Links and notice text from HTML pages, extracted on the executors.

Pages are tokenised with the standard library's ``html.parser``, so tags
inside comments and scripts are not elements and entities are decoded. An
element's text is its text nodes outside comments, scripts and styles, each
stripped of surrounding white space, empty ones dropped. An end tag closes
the most recent open element of that name and everything opened after it;
an end tag with no open element of its name is ignored; void elements never
hold text. Each page is parsed once, in a plain Python UDF: it takes a hundred rows
at a time, while an Arrow batch holds thousands of pages in several copies.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_ELEMENTS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
RAW_TEXT_ELEMENTS = {"script", "style"}
CONTAINERS = ("main", "article", "body")

LINKS_TYPE = T.StructType([
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("titles", T.ArrayType(T.StringType())),
])
DETAIL_TYPE = T.StructType([
    T.StructField("full_text", T.StringType()),
    T.StructField("publication_date", T.StringType()),
])


class _Capture:
    __slots__ = ("depth", "pieces", "open")

    def __init__(self, depth: int):
        self.depth = depth
        self.pieces: list[str] = []
        self.open = True

    def text(self, sep: str) -> str:
        return sep.join(s for s in (p.strip() for p in self.pieces) if s)


class PageWalker(HTMLParser):
    """One pass over a page collecting link texts, the first ``main``,
    ``article`` and ``body`` texts and the first ``time`` element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.active: list[_Capture] = []
        self.buffer: list[str] = []
        self.raw_depth = 0
        self.links: list[tuple[str, _Capture]] = []
        self.containers: dict[str, _Capture] = {}
        self.time_attr: str | None = None
        self.time_capture: _Capture | None = None
        self.time_seen = False

    def _flush(self):
        if self.buffer:
            text = "".join(self.buffer)
            self.buffer = []
            if self.raw_depth == 0:
                for cap in self.active:
                    cap.pieces.append(text)

    def _open_capture(self) -> _Capture:
        cap = _Capture(len(self.stack))
        self.active.append(cap)
        return cap

    def _close_to_depth(self):
        depth = len(self.stack)
        still = []
        for cap in self.active:
            if cap.depth >= depth:
                cap.open = False
            else:
                still.append(cap)
        self.active = still

    def handle_starttag(self, tag, attrs):
        self._flush()
        values = {k: ("" if v is None else v) for k, v in attrs}
        if tag == "a" and "href" in values:
            self.links.append((values["href"], self._open_capture()))
        elif tag in CONTAINERS and tag not in self.containers:
            self.containers[tag] = self._open_capture()
        elif tag == "time" and not self.time_seen:
            self.time_seen = True
            if "datetime" in values:
                self.time_attr = values["datetime"]
            else:
                self.time_capture = self._open_capture()
        if tag in VOID_ELEMENTS:
            self._close_to_depth()
            return
        self.stack.append(tag)
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        if tag not in self.stack:
            return
        while self.stack:
            name = self.stack.pop()
            if name in RAW_TEXT_ELEMENTS:
                self.raw_depth -= 1
            if name == tag:
                break
        self._close_to_depth()

    def handle_data(self, data):
        self.buffer.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def parse_marked_section(self, i, report=1):
        """Sections the standard parser doesn't know end at the next '>', as
        comments do in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            if end < 0:
                return -1
            self.unknown_decl(self.rawdata[i + 3 : end])
            return end + 1

    def finish(self):
        self.close()
        self._flush()


def walk(html: str) -> PageWalker:
    walker = PageWalker()
    walker.feed(html)
    walker.finish()
    return walker


def page_links(html: str) -> tuple[list[str], list[str]]:
    """Every ``<a>`` with an href, in document order, with its text pieces
    joined with no separator."""
    walker = walk(html)
    return [h for h, _ in walker.links], [c.text("") for _, c in walker.links]


def page_detail(html: str) -> tuple[str, str | None]:
    """Main text (first main, else article, else body, else '') joined by
    newlines, and the first time element's datetime attribute or text."""
    walker = walk(html)
    full_text = ""
    for name in CONTAINERS:
        if name in walker.containers:
            full_text = walker.containers[name].text("\n")
            break
    if walker.time_attr is not None:
        published = walker.time_attr
    elif walker.time_capture is not None:
        published = walker.time_capture.text("")
    else:
        published = None
    return full_text, published


@F.udf(LINKS_TYPE, useArrow=False)
def _links_udf(html: str | None) -> tuple[list[str], list[str]]:
    return page_links(html) if isinstance(html, str) else ([], [])


@F.udf(DETAIL_TYPE, useArrow=False)
def _detail_udf(html: str | None) -> tuple[str, str | None]:
    return page_detail(html) if isinstance(html, str) else ("", None)


def html_links(html: Column) -> Column:
    """``array<struct<href, title>>`` of every link of a page, in order."""
    parsed = _links_udf(html)
    return F.arrays_zip(parsed["hrefs"].alias("href"), parsed["titles"].alias("title"))


def html_detail(html: Column) -> Column:
    """``struct<full_text, publication_date>`` of a notice page."""
    return _detail_udf(html)
