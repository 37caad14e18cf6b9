"""The crawl jobs over the raw tables against plain Python loops over the same
rows (the page parser is shared; grouping, de-duplication, the cutoff and
fetch outcomes are recomputed by hand)."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest

from larder.operators.html import page_detail, page_links
from larder.plans import crawl
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import SCALES, tables_dir

NEEDLE = "/food-recalls/recall-alert/"


def _rows(scale, table, cols):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{os.path.join(tables_dir(scale), table)}.parquet')").fetchall()


def brute_links(scale):
    pages = {}
    for site, page, status, html in _rows(scale, "listing_pages", "site, page, status, html"):
        pages[(site, page)] = (status, html)
    out = []
    for (site, page), (status, html) in pages.items():
        if status != 200 or html is None:
            continue
        seen = set()
        hrefs, titles = page_links(html)
        for href, title in zip(hrefs, titles):
            if NEEDLE not in href:
                continue
            url = site + href if href.startswith("/") else href
            if url in seen:
                continue
            seen.add(url)
            out.append((site, page, len(seen) - 1, url, title))
    return out, pages


def brute_cutoff(scale, page_size=100, max_pages=20):
    links, pages = brute_links(scale)
    counts = defaultdict(int)
    for site, page, *_ in links:
        counts[(site, page)] += 1
    kept = []
    for site in {s for s, _ in pages}:
        cutoff = next((p for p in range(max_pages) if counts[(site, p)] < page_size), max_pages - 1)
        ok = all(pages.get((site, p), (None, None))[0] == 200 and pages[(site, p)][1] is not None for p in range(cutoff + 1))
        if ok:
            kept += [r for r in links if r[0] == site and r[1] <= cutoff]
    return kept


@pytest.mark.parametrize("scale", SCALES)
def test_listing_links(spark, scale):
    expected, _ = brute_links(scale)
    assert_same_rows(rows_of_spark(crawl.listing_links_job(spark, tables_dir(scale))), expected, "links")


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_listing_cutoff(spark, scale):
    kept, _ = crawl.cutoff_from_tables(spark, tables_dir(scale))
    assert_same_rows(rows_of_spark(kept), brute_cutoff(scale), "cutoff")


@pytest.mark.parametrize("scale", SCALES)
def test_notice_details_and_outcomes(spark, scale):
    notices = _rows(scale, "notice_pages", "url, status, html")
    expected = [(u, *page_detail(h)) for u, s, h in notices if s == 200 and h is not None]
    assert_same_rows(rows_of_spark(crawl.notice_detail_extract_job(spark, tables_dir(scale))), expected, "details")

    by_url = {u: (s, h) for u, s, h in notices}
    outcome = defaultdict(lambda: [0] * 6)
    for site, page, pos, url, title in brute_cutoff(scale):
        s, h = by_url.get(url, (None, None))
        row = outcome[site]
        row[0] += 1
        if s == 200 and h is not None:
            row[1] += 1
        elif s == 404:
            row[2] += 1
        elif s is not None and 500 <= s <= 599:
            row[3] += 1
        elif s is None:
            row[4] += 1
        else:
            row[5] += 1
    expected = [(site, *vals) for site, vals in outcome.items()]
    assert_same_rows(rows_of_spark(crawl.crawl_fetch_outcomes_job(spark, tables_dir(scale))), expected, "outcomes")


@pytest.mark.parametrize("scale", SCALES)
def test_landed_records_pick_last_page_position(spark, scale):
    by_url = {u: (s, h) for u, s, h in _rows(scale, "notice_pages", "url, status, html")}
    best = {}
    for site, page, pos, url, title in brute_cutoff(scale):
        slug = url.rstrip("/").split("/")[-1][:200]
        if slug in ("", ".", ".."):
            continue
        s, h = by_url.get(url, (None, None))
        ok = s == 200 and h is not None
        text, published = page_detail(h) if ok else ("", None)
        rec = (slug, url, title, text, published, not ok)
        key = (page, pos, site)
        if slug not in best or key > best[slug][0]:
            best[slug] = (key, rec)
    expected = [rec for _, rec in best.values()]
    landed = crawl.landed_records(crawl.crawl_records_from_tables(spark, tables_dir(scale))).select(*crawl.RECORD_COLUMNS)
    assert_same_rows(rows_of_spark(landed), expected, "landed")


@pytest.mark.parametrize("scale", SCALES)
def test_export_manifest_duplicates_and_collisions(spark, scale):
    import json

    d = tables_dir(scale)
    records = {r.slug: r for r in crawl.landed_records(crawl.crawl_records_from_tables(spark, d)).collect()}
    for row in crawl.notice_records_export_job(spark, d).collect():
        parsed = json.loads(row.json)
        rec = records[row.slug]
        assert parsed["url"] == rec.url and parsed["title"] == rec.title and parsed["full_text"] == rec.full_text
        assert parsed.get("publication_date") == rec.publication_date
        assert ("error" in parsed) == rec.failed and (not rec.failed or parsed["error"])

    kept = brute_cutoff(scale)
    by_url = {u: (s, h) for u, s, h in _rows(scale, "notice_pages", "url, status, html")}
    totals = defaultdict(lambda: [0, 0])
    for site, page, pos, url, title in kept:
        s, h = by_url.get(url, (None, None))
        totals[site][0] += 1
        totals[site][1] += 0 if (s == 200 and h is not None) else 1
    manifest = {(r.source, r.total_recalls, r.errors) for r in crawl.scrape_manifest_job(spark, d).collect()}
    assert manifest == {(site + "/food-recalls/recalls", t, e) for site, (t, e) in totals.items()}

    pages_of = defaultdict(set)
    for site, page, pos, url, title in kept:
        pages_of[(site, url)].add(page)
    expected = [(s, u, len(p), min(p), max(p)) for (s, u), p in pages_of.items() if len(p) >= 2]
    assert_same_rows(rows_of_spark(crawl.cross_page_duplicate_links_job(spark, d)), expected, "duplicates")

    urls_of = defaultdict(set)
    for site, page, pos, url, title in kept:
        urls_of[url.rstrip("/").split("/")[-1][:200]].add(url)
    expected = [(slug, len(u), tuple(sorted(u))) for slug, u in urls_of.items() if len(u) >= 2]
    assert_same_rows(rows_of_spark(crawl.slug_collisions_job(spark, d)), expected, "collisions")


@pytest.mark.parametrize("scale", SCALES)
def test_download_manifest_in_list_order(spark, scale):
    from larder.plans import downloads

    sources = _rows(scale, "document_sources", "pos, filename, url, description")
    responses = {u: (s, b) for u, s, b in _rows(scale, "download_responses", "url, status, body")}
    files = []
    for pos, filename, url, description in sorted(sources):
        status, body = responses.get(url, (None, None))
        ok = status == 200 and body is not None
        files.append((filename, url, description, "ok" if ok else "error", len(body) if ok else None))
    row = downloads.download_manifest_job(spark, tables_dir(scale)).collect()[0]
    assert row.total_pdfs == len(sources) and row.successful == sum(f[3] == "ok" for f in files)
    assert [(f.filename, f.url, f.description, f.status, f.size_bytes) for f in row.files] == files
    assert all((f.error is None) == (f.status == "ok") for f in row.files)


@pytest.mark.parametrize("scale", SCALES)
def test_report_pages_against_the_extractor(spark, scale):
    from larder.operators.pdf import extract_pages
    from larder.plans import reports

    expected = []
    for path, length, content in _rows(scale, "report_files", "path, length, content"):
        name = path.rsplit("/", 1)[-1]
        if not name.endswith(".pdf") or name.startswith("_") or length <= 0:
            continue
        try:
            pages = extract_pages(bytes(content))
        except Exception:
            pages = []
        expected += [(name, path, length, i + 1, t) for i, t in enumerate(pages) if t]
    docs = reports.grocery_documents(reports.report_bronze(reports.report_files(spark, tables_dir(scale))))
    assert_same_rows(rows_of_spark(docs), expected, "pages")


def test_refresh_report_equals_rules_counted_one_by_one(spark):
    from larder.operators.quality import rule_counts
    from larder.plans import cpi, recalls, refresh, reports, retail

    d = tables_dir("sf0.01")
    report = {(r.dataset, r.rule): (r.passed, r.failed) for r in refresh.refresh_quality_report_job(spark, d).collect()}
    retail_bronze = retail.retail_bronze(retail.retail_lines(spark, d))
    cpi_bronze = cpi.cpi_bronze(cpi.cpi_lines(spark, d))
    recall_bronze = recalls.bronze_from_tables(spark, d)
    report_bronze = reports.report_bronze(reports.report_files(spark, d))
    parts = [
        ("retail_bronze_ingest", retail_bronze, retail.BRONZE_RULES),
        ("retail_turnover", retail.retail_turnover(retail_bronze), retail.TURNOVER_RULES),
        ("cpi_bronze_ingest", cpi_bronze, cpi.BRONZE_RULES),
        ("food_price_index", cpi.food_price_index(cpi_bronze), cpi.INDEX_RULES),
        ("recall_bronze_ingest", recall_bronze, recalls.BRONZE_RULES),
        ("food_recalls", recalls.food_recalls(recall_bronze), recalls.RECALL_RULES),
        ("report_bronze_ingest", report_bronze, reports.BRONZE_RULES),
        ("grocery_documents", reports.grocery_documents(report_bronze), reports.DOCUMENT_RULES),
    ]
    expected = {}
    for name, df, rules in parts:
        for r in rule_counts(df, rules).collect():
            expected[(name, r.rule)] = (r.passed, r.failed)
    assert report == expected and len(report) == 15
