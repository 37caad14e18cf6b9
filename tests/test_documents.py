"""PDF page text and the report scan, on PDFs generated here."""

from __future__ import annotations

import datetime as dt
import zlib

import pyarrow as pa
import pytest

from larder.operators.pdf import PdfError, _pages_by_file, extract_pages
from larder.plans import reports


def make_pdf(pages: list[str], compress: bool = False) -> bytes:
    """A minimal text-only PDF with one Helvetica text stream per page."""
    objs = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 3: b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica >>"}
    kids = []
    for i, text in enumerate(pages):
        content_id, page_id = 4 + 2 * i, 5 + 2 * i
        lines = [ln.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)") for ln in text.split("\n")] if text else []
        body = b"BT /F1 10 Tf 12 TL 56 790 Td " + b" ".join(f"({ln}) Tj T*".encode("latin-1") for ln in lines) + b" ET"
        if compress:
            body = zlib.compress(body)
            header = f"<< /Length {len(body)} /Filter /FlateDecode >>".encode()
        else:
            header = f"<< /Length {len(body)} >>".encode()
        objs[content_id] = header + b"\nstream\n" + body + b"\nendstream"
        objs[page_id] = f"<< /Type /Page /Parent 2 0 R /Contents {content_id} 0 R >>".encode()
        kids.append(f"{page_id} 0 R")
    objs[2] = f"<< /Type /Pages /Kids [{' '.join(kids)}] /Count {len(pages)} >>".encode()
    out = b"%PDF-1.4\n"
    for oid in sorted(objs):
        out += f"{oid} 0 obj\n".encode() + objs[oid] + b"\nendobj\n"
    return out + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def test_pages_come_from_the_chosen_extractor(spark):
    bronze = spark.createDataFrame([("/r/a.pdf", "a.pdf", 5, b"x|y"), ("/r/b.pdf", "b.pdf", 5, b"z")], "path string, filename string, length bigint, content binary")
    split = lambda data: data.decode().split("|")
    got = {(r.filename, r.page_number, r.page_text) for r in reports.grocery_documents(bronze, split).collect()}
    assert got == {("a.pdf", 1, "x"), ("a.pdf", 2, "y"), ("b.pdf", 1, "z")}


def test_pages_of_a_file_are_handed_on_before_the_next_is_read():
    read = []

    def extract(data):
        read.append(data)
        return [data.decode(), ""]

    results = _pages_by_file(iter([pa.array([b"a", None, b"b"])]), extract)
    assert next(results).to_pylist() == [{"pages": ["a", ""], "error": None}] and read == [b"a"]
    assert [r for a in results for r in a.to_pylist()] == [{"pages": [], "error": "no content"}, {"pages": ["b", ""], "error": None}]


def test_extract_plain_and_flate_pages():
    pages = ["First page of text", "", "short", "a (b) c\\d\nsecond line"]
    assert extract_pages(make_pdf(pages)) == pages
    assert extract_pages(make_pdf(pages, compress=True)) == pages


def test_documents_number_pages_before_dropping_blank_ones(spark):
    good = make_pdf(["First page of text", "", "short"])
    T0 = dt.datetime(2025, 1, 1)
    rows = [
        ("/r/good.pdf", T0, len(good), good),
        ("/r/bad.pdf", T0, 9, b"\x00garbage!"),
        ("/r/cut.pdf", T0, 40, good[:40]),
        ("/r/empty.pdf", T0, 0, b""),
        ("/r/_skip.pdf", T0, len(good), good),
        ("/r/UPPER.PDF", T0, len(good), good),
        ("/r/note.txt", T0, 4, b"text"),
    ]
    files = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    bronze = reports.report_bronze(files)
    assert sorted(r.filename for r in bronze.collect()) == ["bad.pdf", "cut.pdf", "good.pdf"]
    docs = sorted((r.filename, r.page_number, r.page_text) for r in reports.grocery_documents(bronze).collect())
    assert docs == [("good.pdf", 1, "First page of text"), ("good.pdf", 3, "short")]
    counts = {r.filename: (r.pages, r.text_pages, r.readable) for r in reports.report_page_counts(bronze).collect()}
    assert counts == {"good.pdf": (3, 2, True), "bad.pdf": (0, 0, False), "cut.pdf": (0, 0, False)}
    inventory = {r.filename: (r.scanned, r.pdf_header, r.pdf_trailer) for r in reports.report_file_inventory(files).collect()}
    assert inventory["good.pdf"] == (True, True, True)
    assert inventory["cut.pdf"] == (True, True, False)
    assert inventory["UPPER.PDF"] == (False, True, True)
    assert inventory["empty.pdf"] == (False, False, False)


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi_mode(spark, request):
    """Run every case with ANSI mode on and off: results must not change."""
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", previous)


def test_text_in_glyph_codes_is_refused():
    plain = make_pdf(["/Subtype /Type0 is text here"])
    assert extract_pages(plain) == ["/Subtype /Type0 is text here"]
    with pytest.raises(PdfError, match="glyph codes"):
        extract_pages(plain.replace(b"/Subtype /Type1", b"/Subtype /Type0"))


def test_binary_folder_scan_round_trip(spark, tmp_path):
    from larder.sources.binary import read_binary_files
    from larder.sources.landing import write_files
    good = make_pdf(["hello"])
    rows = spark.createDataFrame([("a b é.pdf", good), ("c.pdf", b"%PDF-x")], "name string, body binary")
    write_files(rows, str(tmp_path), "name", "body")
    (tmp_path / "_hidden.pdf").write_bytes(good)
    (tmp_path / "empty.pdf").write_bytes(b"")
    back = reports.report_bronze(read_binary_files(spark, str(tmp_path)))
    got = sorted((r.filename, bytes(r.content)) for r in back.collect())
    assert got == [("a b é.pdf", good), ("c.pdf", b"%PDF-x")]
