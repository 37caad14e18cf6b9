"""Recall records and structured notices on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from larder.plans import recalls

T0 = dt.datetime(2024, 3, 1)


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi_mode(spark, request):
    """Run every case with ANSI mode on and off: results must not change."""
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", previous)


def files(spark, rows):
    return spark.createDataFrame(
        [(p, T0 + dt.timedelta(minutes=i), len(c.encode()), c) for i, (p, c) in enumerate(rows)],
        "path string, modificationTime timestamp, length bigint, content string",
    )


def record(**fields):
    return json.dumps(fields, ensure_ascii=False, indent=2)


def test_bronze_skips_manifests_broken_files_and_missing_urls(spark):
    df = files(spark, [
        ("/l/a.json", record(url="u1", title="Company X – Product Y", full_text="Sold in Victoria and NSW", publication_date="2024-03-12")),
        ("/l/_manifest.json", record(url="m", source="x")),
        ("/l/b.json", '{\n  "url": "u2", "tit'),
        ("/l/c.json", record(title="no url")),
        ("/l/d.json", record(url=None, title="null url")),
        ("/l/e.JSON", record(url="u3")),
        ("/l/f.json", record(url="u4", full_text="", error="HTTP 500", extra=1)),
        ("/l/g.json", "[1, 2]"),
        ("/l/h.json", "{'url': 'single quotes'}"),
    ])
    bronze = recalls.recall_bronze(df).select(*recalls.BRONZE_COLUMNS)
    got = sorted(tuple(r) for r in bronze.collect())
    assert got == [
        ("u1", "Company X – Product Y", "Sold in Victoria and NSW", "2024-03-12", None, "/l/a.json"),
        ("u4", None, "", None, "HTTP 500", "/l/f.json"),
    ]
    quarantine = {r.path: r.reason for r in recalls.recall_file_quarantine(df).collect()}
    assert quarantine == {"/l/b.json": "malformed", "/l/c.json": "missing_url", "/l/d.json": "missing_url",
                          "/l/e.JSON": "not_json_name", "/l/g.json": "malformed", "/l/h.json": "malformed"}


def structured_df(spark, titles=None, texts=None, dates=None):
    n = max(len(x or []) for x in (titles, texts, dates))
    rows = [(f"u{i}", (titles or [None] * n)[i], (texts or [None] * n)[i], (dates or [None] * n)[i], None, f"/f{i}.json")
            for i in range(n)]
    bronze = spark.createDataFrame(rows, "url string, title string, full_text string, publication_date string, error string, source_file string")
    return recalls.food_recalls(bronze)


def structured(spark, **kw):
    return structured_df(spark, **kw).collect()


def test_title_split(spark):
    titles = ["Company X – Product Y", "Sun-Ripe Co – Dried Figs", "A - B - C", "Acme — Oat Bar", "No dash here", None]
    got = [(r.company, r.product_name) for r in structured(spark, titles=titles)]
    assert got == [("Company X", "Product Y"), ("Sun", "Ripe Co – Dried Figs"), ("A", "B - C"), ("", ""), ("", ""), (None, None)]


def test_state_tags_are_substring_matches(spark):
    texts = ["Sold in Victoria and NSW", "sold in western australia", "sold in nsw", "USA notice", "WARNING: CONTACT us", None]
    got = [r.affected_states for r in structured(spark, texts=texts)]
    assert got == ["NSW, VIC", "WA", "", "SA", "WA, NT, ACT", ""]


def test_recall_date(spark):
    dates = ["2024-03-12", "2024-03-12T23:30:00-11:00", "12 March 2024", "", None, "2024-02-30"]
    got = [r.recall_date for r in structured(spark, dates=dates)]
    assert got == [dt.date(2024, 3, 12), dt.date(2024, 3, 12), None, None, None, None]


def test_latest_notice_and_changes(spark):
    df = files(spark, [
        ("/l/c1/a.json", record(url="u1", title="old", full_text="t")),
        ("/l/c2/a.json", record(url="u1", title="new", full_text="t")),
        ("/l/c1/b.json", record(url="u2", title="same", full_text="t")),
        ("/l/c2/b.json", record(url="u2", title="same", full_text="t")),
    ])
    bronze = recalls.recall_bronze(df)
    latest = {r.url: (r.title, r.copies, r.source_file) for r in recalls.recall_latest_notice(bronze).collect()}
    assert latest == {"u1": ("new", 2, "/l/c2/a.json"), "u2": ("same", 2, "/l/c2/b.json")}
    changes = {r.url: (r.first_file, r.last_file, r.text_changed) for r in recalls.recall_notice_changes(bronze).collect()}
    assert changes == {"u1": ("/l/c1/a.json", "/l/c2/a.json", True), "u2": ("/l/c1/b.json", "/l/c2/b.json", False)}


def test_hazard_lines(spark):
    rows = structured_df(spark, texts=["x\nProblem:  bad seal \nFood safety hazard: Listeria\nmore", "Problem:   \n", None])
    got = [(r.problem, r.hazard) for r in recalls.recall_hazard_extract(rows).orderBy("source_url").collect()]
    assert got == [("bad seal", "Listeria"), ("", None), (None, None)]


def test_company_counts_rank_and_tie_order(spark):
    rows = structured_df(spark, titles=["B – x", "A – y", "B – z", "a – w", "", None], dates=["2024-01-02", "2024-01-01", "2023-05-01", None, None, None])
    ranked = [tuple(r) for r in recalls.recall_company_counts(rows, k=2).collect()]
    assert ranked == [(1, "B", 2, dt.date(2023, 5, 1), dt.date(2024, 1, 2)), (2, "A", 1, dt.date(2024, 1, 1), dt.date(2024, 1, 1))]
