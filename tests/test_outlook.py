"""Forecasts, the state overview, page search, manifest checks and the
publisher's CSV files, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pytest

from larder.plans import crawl, recalls, retail
from larder.plans.flows import recalls_from_crawl
from larder.plans.forecast import retail_turnover_forecast
from larder.plans.overview import state_quarter_overview
from larder.plans.page_search import report_page_search
from larder.plans.publisher import load_observation_files
from larder.sources.observations import CPI_COLUMNS, RETAIL_COLUMNS
from larder.sources.tables import TableStore
from tests.conftest import tables_dir

TURNOVER = "state string, industry string, month date, turnover_millions double, year int, quarter int"


def month(n: int) -> dt.date:
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def turnover(spark, rows):
    return spark.createDataFrame([(s, i, m, v, m and m.year, m and (m.month + 2) // 3) for s, i, m, v in rows], TURNOVER)


def test_forecast_is_the_least_squares_fit(spark):
    random = np.random.default_rng(5)
    kept = [n for n in range(3, 43) if n not in (7, 20, 21)]
    values = {n: float(100 + 2 * n + 10 * (n % 12) + random.normal()) for n in kept}
    rows = [("A", "x", month(n), v) for n, v in values.items()]
    rows += [("A", "short", month(n), 1.0) for n in range(23)]
    rows += [("A", "no May", month(n), 1.0) for n in range(40) if n % 12 != 4]
    rows += [("A", "x", month(43), None), ("A", "x", None, 5.0), (None, "x", month(1), 5.0)]
    got = {r.month: r.forecast_millions for r in retail_turnover_forecast(turnover(spark, rows)).collect()}

    def design(n):
        return [float(n % 12 == s) for s in range(12)] + [n]

    fit, *_ = np.linalg.lstsq(np.array([design(n) for n in kept]), np.array(list(values.values())), rcond=None)
    assert got == {month(n): pytest.approx(float(np.dot(design(n), fit))) for n in range(43, 55)}


def test_month_totals_count_the_states_behind_them(spark):
    rows = [("A", "x", month(0), 1.5), ("B", "x", month(0), -0.5), ("C", "x", month(0), None), ("A", "x", month(1), None), ("A", "x", None, 9.0)]
    got = {tuple(r) for r in retail.retail_state_month_turnover(turnover(spark, rows)).collect()}
    assert got == {("x", month(0), 1.0, 2), ("x", month(1), None, 0)}


def test_overview_has_every_quarter_of_any_feed(spark):
    quarterly = spark.createDataFrame(
        [("Victoria", "Food retailing", 2024, 1, 10.0, True), ("Victoria", "Food retailing", 2024, 2, 11.0, False),
         ("Victoria", "Department stores", 2024, 1, 99.0, True)],
        "state string, industry string, year int, quarter int, total_millions double, complete boolean",
    )
    food = "Food and non-alcoholic beverages"
    inflation = spark.createDataFrame(
        [("Victoria", food, "2024-Q1", 120.0, 3.5), ("Tasmania", food, "2024-Q1", None, None),
         ("Victoria", "All groups CPI", "2024-Q1", 1.0, 1.0), ("Victoria", food, "2024", 1.0, 1.0)],
        "state string, index_category string, quarter string, cpi_index double, yoy_pct double",
    )
    tags = spark.createDataFrame(
        [("u1", dt.date(2024, 3, 31), "VIC"), ("u2", dt.date(2024, 1, 1), "VIC"), ("u1", dt.date(2024, 3, 31), "NSW"), ("u3", None, "NSW")],
        "source_url string, recall_date date, state string",
    )
    got = {tuple(r) for r in state_quarter_overview(quarterly, inflation, tags).collect()}
    assert got == {
        ("Victoria", "2024-Q1", 10.0, 120.0, 3.5, 2), ("Tasmania", "2024-Q1", None, None, None, 0),
        ("New South Wales", "2024-Q1", None, None, None, 1),
    }


def test_page_search_scores_like_the_formula(spark):
    texts = ["Margins, margins and COMPETITION", "nothing here", "supermarket_margins 2024", "École supermarket", "margins, margins and competition"]
    pages = [(f"/r{i % 2}.pdf", f"r{i % 2}.pdf", i, t) for i, t in enumerate(texts)]
    words = [re.findall(r"[^\W_]+", t.lower()) for t in texts]
    mean = sum(map(len, words)) / len(words)
    expected = []
    for (path, name, number, _), page in zip(pages, words, strict=True):
        score = 0.0
        for term in {"supermarket", "competition", "margins"}:
            n, f = sum(term in w for w in words), page.count(term)
            score += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(page) / mean))
        if score:
            expected.append((-round(score, 6), path, number, name))
    df = spark.createDataFrame(pages, "source_path string, filename string, page_number int, page_text string")
    got = [tuple(r) for r in report_page_search(df, "Supermarket competition margins", k=3).collect()]
    assert got == [(i + 1, path, name, number, pytest.approx(-score)) for i, (score, path, number, name) in enumerate(sorted(expected)[:3])]
    assert report_page_search(df.limit(0)).collect() == []


def test_manifests_are_compared_with_landed_files(spark):
    files = spark.createDataFrame([
        ("/a/_manifest.json", json.dumps({"total_recalls": 3, "errors": "1"})),
        ("/a/x.json", json.dumps({"url": "u", "error": "HTTP 500"})), ("/a/y.json", "{broken"), ("/a/z.JSON", "{}"),
        ("/b/x.json", json.dumps({"url": "u", "error": None})),
        ("/c/_manifest.json", '{"total_recalls": 3} {}'), ("/d/_manifest.json", '{"total_recalls": 0, "errors": 0}'),
    ], "path string, content string")
    got = {tuple(r) for r in recalls.crawl_manifest_check(files).collect()}
    assert got == {("/a", 3, 2, 1, None, 1), ("/b", None, 1, None, None, 0), ("/c", None, 0, None, None, 0), ("/d", 0, 0, 0, 0, 0)}


def test_csv_files_load_by_header_name(spark, tmp_path):
    line = {"DATAFLOW": "d", "MEASURE": "M1", "INDUSTRY": "20", "TSEST": "20", "REGION": "1", "FREQ": "M", "TIME_PERIOD": "2024-01"}
    quoted = '" 5 ""x"", y\nz"'
    for name, columns in (("one", list(line)), ("two", list(line)[::-1])):
        folder = tmp_path / "retail" / name
        folder.mkdir(parents=True)
        fields = [*(line[c] for c in columns), quoted if name == "two" else "", "extra"]
        (folder / "lines.csv").write_text(",".join([*columns, "OBS_VALUE", "NEW"]) + "\n" + ",".join(fields) + "\n")
    (tmp_path / "cpi").mkdir()
    (tmp_path / "cpi" / "q.csv").write_text("REGION,INDEX,MEASURE,TSEST,FREQ,TIME_PERIOD,OBS_VALUE\n2,10001,1,10,Q,2024-Q1,7\n")
    landed = dt.datetime(2024, 2, 1, 12)
    sent = {"one": "retail/one/lines.csv", "two": "retail/two/lines.csv", "q": "cpi/q.csv"}
    received = spark.createDataFrame(
        [(f"file:{tmp_path}/{path}", name, landed) for name, path in sent.items()], "file string, source_file string, landed_at timestamp"
    )
    store = TableStore(spark, str(tmp_path / "store"))
    got = {tuple(r) for r in load_observation_files(store, str(tmp_path / "retail"), str(tmp_path / "cpi"), received).collect()}
    assert got == {("retail", "20", "1", "2024-01", ' 5 "x", y\nz', "two", landed), ("cpi", "10001", "2", "2024-Q1", "7", "q", landed)}
    assert store.load("retail_bronze").columns == RETAIL_COLUMNS and store.load("cpi_bronze").columns == CPI_COLUMNS


def test_crawled_notices_come_back_from_their_files(spark, tmp_path):
    listing, notices = (table(spark, tables_dir("sf0.001")) for table in (crawl.listing_pages_table, crawl.notice_pages_table))
    got = recalls_from_crawl(listing, notices, TableStore(spark, str(tmp_path / "flow")))
    records = crawl.collect_notices(listing, notices, str(tmp_path / "landing"), str(tmp_path / "runs")).filter("NOT startswith(slug, '_')")
    expected = recalls.food_recalls(records)
    assert got.count() > 0
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
