"""Live collection against file:// addresses written here (no network)."""

from __future__ import annotations

import json
import os

import pytest

from larder.plans import collection
from larder.plans.retail import RETAIL_REQUEST
from larder.sources.observations import RETAIL_COLUMNS, read_sdmx_csv


def link(slug, title):
    return f'<a href="/food-recalls/recall-alert/{slug}">{title}</a>'


def test_sdmx_url():
    url = collection.sdmx_data_url("https://stats.example/rest", "AG,RT,1.0.0", RETAIL_REQUEST, "2010-01")
    assert url == "https://stats.example/rest/data/AG,RT,1.0.0/M1.20+41+42+43+44+45.20.1+2+3+4+5+6+7+8.M?format=csv&startPeriod=2010-01"


def test_land_csv_and_fail_on_error(spark, tmp_path):
    src = tmp_path / "extract.csv"
    header = ",".join(RETAIL_COLUMNS)
    src.write_text(header + "\nRT,M1,20,20, 1,M,2024-01,..,AUD,6,,,f.csv,2024-02-01T00:00:00Z\n", encoding="utf-8")
    df = collection.land_sdmx_csv(spark, src.as_uri(), str(tmp_path / "landing"), "retail.csv", RETAIL_COLUMNS)
    row = df.collect()[0]
    assert (row.REGION, row.OBS_VALUE, row.OBS_STATUS) == (" 1", "..", None)
    with pytest.raises(collection.FetchFailed):
        collection.land_sdmx_csv(spark, (tmp_path / "missing.csv").as_uri(), str(tmp_path / "l2"), "x.csv", RETAIL_COLUMNS)


def test_csv_columns_are_matched_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('REGION,EXTRA,TIME_PERIOD,OBS_VALUE,MEASURE\n1,x,2024-01,"5,\n0",M1\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("OBS_VALUE,MEASURE,TIME_PERIOD,REGION\n7,M2,2024-02, 2\n", encoding="utf-8")
    rows = read_sdmx_csv(spark, str(tmp_path), RETAIL_COLUMNS).orderBy("TIME_PERIOD").collect()
    assert [(r.MEASURE, r.REGION, r.OBS_VALUE, r.INDUSTRY) for r in rows] == [("M1", "1", "5,\n0", None), ("M2", " 2", "7", None)]
    assert [r.source_file.rsplit("/", 1)[1] for r in rows] == ["a.csv", "b.csv"]
    assert all(r.landed_at is not None for r in rows)
    (tmp_path / "c.csv").write_text("7,M2,2024-02,2\n", encoding="utf-8")
    with pytest.raises(Exception, match="no header"):
        read_sdmx_csv(spark, str(tmp_path), RETAIL_COLUMNS).collect()


def test_csv_files_may_have_any_number_of_columns(spark, tmp_path):
    extra = [f"E{i}" for i in range(200)]
    names = [*extra[:150], "TIME_PERIOD", *extra[150:], "OBS_VALUE", "source_file"]
    lines = [",".join(["e"] * 150 + [f"2024-{m:02d}"] + ["e"] * 50 + [str(m), ""]) for m in range(1, 13)]
    (tmp_path / "wide [1] é.csv").write_text("\n".join([",".join(names), *lines]), encoding="utf-8")
    found = read_sdmx_csv(spark, str(tmp_path), RETAIL_COLUMNS)
    assert {(r.TIME_PERIOD, r.OBS_VALUE, r.source_file) for r in found.collect()} == {(f"2024-{m:02d}", str(m), None) for m in range(1, 13)}
    plan = found.select("OBS_VALUE")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<c201:string>" in plan


def test_live_crawl_from_files(spark, tmp_path):
    site_dir = tmp_path / "site"
    notice_dir = site_dir / "food-recalls" / "recall-alert"
    notice_dir.mkdir(parents=True)
    (site_dir / "page-0.html").write_text(link("a", "Acme – Figs") + link("b", "Bee – Honey"), encoding="utf-8")
    (site_dir / "page-1.html").write_text(link("c", "Cee – Oats"), encoding="utf-8")
    (notice_dir / "a").write_text("<main>Sold in Victoria</main><time datetime='2024-05-01'>1 May</time>", encoding="utf-8")
    (notice_dir / "c").write_text("<article>Recalled nationally</article>", encoding="utf-8")
    site = site_dir.as_uri()
    sites = spark.createDataFrame([(site,)], "site string")
    landing = str(tmp_path / "landing")
    out = collection.collect_notices_live(
        spark, sites, landing, str(tmp_path / "store"), max_pages=3, page_size=2,
        url_template="{site}/page-{page}.html", timeout=5, parallelism=2,
    )
    got = {r.slug: (r.full_text, r.publication_date, r.failed) for r in out.collect()}
    assert got == {"a": ("Sold in Victoria", "2024-05-01", False), "b": ("", None, True), "c": ("Recalled nationally", None, False)}
    record = json.loads((tmp_path / "landing" / "b.json").read_text(encoding="utf-8"))
    assert record["title"] == "Bee – Honey" and record["error"] and record["full_text"] == ""
    assert os.path.isdir(landing + "_manifest")


def test_live_downloads_from_files(spark, tmp_path):
    (tmp_path / "a.pdf").write_bytes(b"%PDF-1.4 a")
    sources = spark.createDataFrame([
        (1, "a.pdf", (tmp_path / "a.pdf").as_uri(), "report"),
        (2, "b.pdf", (tmp_path / "gone.pdf").as_uri(), None),
    ], "pos bigint, filename string, url string, description string")
    landing = str(tmp_path / "landing")
    landed = [tuple(r) for r in collection.collect_documents_live(sources, landing, str(tmp_path / "store"), timeout=5).collect()]
    assert landed == [("a.pdf", 1, (tmp_path / "a.pdf").as_uri(), 10)]
    assert (tmp_path / "landing" / "a.pdf").read_bytes() == b"%PDF-1.4 a"
    manifest = spark.read.option("recursiveFileLookup", True).json(landing + "_manifest").collect()[0]
    assert (manifest.total_pdfs, manifest.successful) == (2, 1)
