"""Page text of PDF reports, extracted on the executors.

``pdf_pages`` is an Arrow UDF returning one text per page in page-tree order. It
hands on the pages of each file before it reads the next: their text can be many
times the size of the file. The reader is an argument; the one here reads text-only PDFs whose page content streams are
plain or Flate-compressed and drawn with the text operators (``Tj``, ``TJ``,
``'``, ``"``); a blank page gives ''. A file that cannot be read as a whole
(random bytes, truncation, missing objects, unsupported filters) gives no
pages and an error text, so it is counted rather than silently lost.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterator
from importlib.util import find_spec

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGES_TYPE = T.StructType([
    T.StructField("pages", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

_ARROW_PAGES = pa.struct([("pages", pa.list_(pa.string())), ("error", pa.string())])

#: Turns the bytes of a file into the text of its pages.
Extractor = Callable[[bytes], list[str]]

_OBJECT = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)\bendobj", re.S)
_REF = re.compile(rb"(\d+)\s+\d+\s+R")
_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\n?endstream", re.S)
_TOKEN = re.compile(rb"\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\)|<[0-9A-Fa-f\s]*>|\[|\]|/[^\s/\[\]()<>]+|[A-Za-z'\"*]+|[-+0-9.]+", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"(": b"(", b")": b")", b"\\": b"\\"}
_LINE_BREAKS = {b"T*", b"'", b'"', b"Td", b"TD", b"Tm", b"ET"}

#: Fonts whose strings are numbers of glyphs, not characters.
_GLYPH_FONT = re.compile(rb"/Subtype\s*/Type0\b|/Encoding\s*/Identity-[HV]\b")


class PdfError(ValueError):
    """The file cannot be read as a text PDF."""


def _objects(data: bytes) -> dict[int, bytes]:
    objs = {int(m.group(1)): m.group(3) for m in _OBJECT.finditer(data)}
    if not data.startswith(b"%PDF-") or not objs:
        raise PdfError("not a PDF")
    return objs


def _dict_value(body: bytes, key: bytes) -> bytes | None:
    m = re.search(rb"/" + key + rb"\b\s*(\[[^\]]*\]|\d+\s+\d+\s+R|/\w+|\d+)", body)
    return m.group(1) if m else None


def _stream(body: bytes) -> bytes:
    m = _STREAM.search(body)
    if m is None:
        raise PdfError("content without stream")
    raw = m.group(1)
    header = body[: m.start()]
    filters = re.findall(rb"/(\w+Decode)", header)
    for f in filters:
        if f == b"FlateDecode":
            raw = zlib.decompress(raw)
        else:
            raise PdfError(f"unsupported filter {f.decode()}")
    return raw


def _page_ids(objs: dict[int, bytes]) -> list[int]:
    catalog = next((b for b in objs.values() if re.search(rb"/Type\s*/Catalog\b", b)), None)
    if catalog is None:
        raise PdfError("no catalog")
    root = _dict_value(catalog, b"Pages")
    if root is None:
        raise PdfError("no page tree")
    pages, stack, seen = [], [int(_REF.match(root).group(1))], set()
    while stack:
        oid = stack.pop()
        if oid in seen or oid not in objs:
            raise PdfError(f"missing page tree object {oid}")
        seen.add(oid)
        body = objs[oid]
        if re.search(rb"/Type\s*/Pages\b", body):
            kids = _dict_value(body, b"Kids") or b"[]"
            stack.extend(reversed([int(x) for x in _REF.findall(kids)]))
        else:
            pages.append(oid)
    return pages


def _unescape(s: bytes) -> bytes:
    out, i = bytearray(), 0
    while i < len(s):
        c = s[i:i + 1]
        if c != b"\\":
            out += c
            i += 1
            continue
        nxt = s[i + 1:i + 2]
        if nxt in _ESCAPES:
            out += _ESCAPES[nxt]
            i += 2
        elif nxt.isdigit():
            m = re.match(rb"[0-7]{1,3}", s[i + 1:i + 4])
            out.append(int(m.group(0), 8) & 0xFF)
            i += 1 + len(m.group(0))
        elif nxt in (b"\n", b"\r"):
            i += 2 + (nxt == b"\r" and s[i + 2:i + 3] == b"\n")
        else:
            out += nxt
            i += 2
    return bytes(out)


def _text(content: bytes) -> str:
    lines, line, operands = [], [], []
    for tok in _TOKEN.findall(content):
        if tok.startswith(b"("):
            operands.append(_unescape(tok[1:-1]).decode("latin-1"))
        elif tok.startswith(b"<"):
            hexed = re.sub(rb"\s", b"", tok[1:-1])
            operands.append(bytes.fromhex((hexed + b"0" * (len(hexed) % 2)).decode()).decode("latin-1"))
        elif tok in (b"Tj", b"TJ", b"'", b'"'):
            if tok in (b"'", b'"') and line:
                lines.append("".join(line))
                line = []
            line.extend(operands)
            operands = []
        elif tok in _LINE_BREAKS:
            if line:
                lines.append("".join(line))
                line = []
            operands = []
        elif tok[:1].isalpha():
            operands = []
    if line:
        lines.append("".join(line))
    return "\n".join(lines)


def extract_pages(data: bytes) -> list[str]:
    """Text of every page of a PDF, in page order; raises ``PdfError``."""
    objs = _objects(data)
    if any(_GLYPH_FONT.search(body.partition(b"stream")[0]) for body in objs.values()):
        raise PdfError("text in glyph codes")
    texts = []
    for pid in _page_ids(objs):
        contents = _dict_value(objs[pid], b"Contents")
        refs = [int(x) for x in _REF.findall(contents)] if contents else []
        parts = []
        for ref in refs:
            if ref not in objs:
                raise PdfError(f"missing content object {ref}")
            parts.append(_text(_stream(objs[ref])))
        texts.append("\n".join(p for p in parts if p))
    return texts


def pypdf_pages(data: bytes) -> list[str]:
    """Text of every page, read by the pypdf library."""
    from pypdf import PdfReader

    return [page.extract_text() or "" for page in PdfReader(io.BytesIO(data)).pages]


def _pages_or_error(data, extract: Extractor = extract_pages) -> tuple[list[str], str | None]:
    if data is None:
        return [], "no content"
    try:
        return extract(bytes(data)), None
    except Exception as exc:
        # Any failure loses this file only: it yields no pages and the error
        # is kept, so one corrupt report never stops the job.
        return [], f"{type(exc).__name__}: {exc}"


def _pages_by_file(batches: Iterator[pa.Array], extract: Extractor) -> Iterator[pa.Array]:
    for batch in batches:
        for content in batch:
            pages, error = _pages_or_error(content.as_py(), extract)
            yield pa.array([{"pages": pages, "error": error}], _ARROW_PAGES)


def pdf_pages(content: Column, extract: Extractor | None = None) -> Column:
    """``struct<pages: array<string>, error: string>`` for a binary PDF column.

    ``extract`` gives the page texts of a file. By default that is the pypdf
    library where it is installed, and else ``extract_pages``."""
    chosen = extract or (pypdf_pages if find_spec("pypdf") else extract_pages)

    @F.arrow_udf(PAGES_TYPE)
    def pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _pages_by_file(batches, chosen)

    return pages(content)
