"""The crawl in waves against the one over whole tables, with stops between."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators.fetch import in_lanes
from larder.plans import crawl
from larder.plans.waves import WaveCrawl, ask_captured
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import SCALES, tables_dir


@pytest.mark.parametrize("scale", SCALES)
def test_waves_ask_for_what_the_cutoff_keeps(spark, tmp_path, scale):
    pages, notices = crawl.listing_pages_table(spark, tables_dir(scale)), crawl.notice_pages_table(spark, tables_dir(scale))
    asked = []

    def ask(addresses):
        asked.append({(r.site, r.url) for r in addresses.collect()})
        return ask_captured(pages, notices)(addresses)

    for _ in range(3):
        assert WaveCrawl(spark, str(tmp_path), pages, ask, wave_size=40).run(max_waves=1) == 1
    done = WaveCrawl(spark, str(tmp_path), pages, ask, wave_size=40)
    done.run()
    assert done.run() == 0 and len(set().union(*asked)) == sum(map(len, asked))

    kept, sites = crawl.cutoff_from_tables(spark, tables_dir(scale))
    by_url = notices.select("url", "status", F.col("html").isNotNull().alias("has"))
    expected = rows_of_spark(
        kept.select("site", "url").distinct().join(by_url, "url", "left")
        .select("site", F.lit("notice"), "url", "status", F.coalesce((F.col("status") == 200) & F.col("has"), F.lit(False)))
    )
    by_page = {(r.site, r.page): (r.status, r.html is not None) for r in pages.collect()}
    for site in sites.collect():
        for page in range(site.cutoff + 1):
            status, has = by_page.get((site.site, page), (None, False))
            expected.append((site.site, "listing", f"{site.site}/food-recalls/recalls?items_per_page=100&page={page}", status, status == 200 and has))
    assert_same_rows(rows_of_spark(done.log()), expected, "log")
    assert {r.site for r in done.failed.read().collect()} == {r.site for r in sites.filter("failed").collect()}


def test_a_wave_without_stored_answers_is_asked_again(spark, tmp_path):
    pages = crawl.listing_pages_table(spark, tables_dir("sf0.001"))
    answer, calls = ask_captured(pages, crawl.notice_pages_table(spark, tables_dir("sf0.001"))), []

    def failing(addresses):
        calls.append(addresses.count())
        if len(calls) == 2:
            raise ConnectionError("made up for the test")
        return answer(addresses)

    with pytest.raises(ConnectionError):
        WaveCrawl(spark, str(tmp_path / "a"), pages, failing).run()
    stopped, whole = WaveCrawl(spark, str(tmp_path / "a"), pages, failing), WaveCrawl(spark, str(tmp_path / "b"), pages, answer)
    assert stopped.run() == whole.run() - 1 and calls[1] == calls[2]
    assert_same_rows(rows_of_spark(stopped.log()), rows_of_spark(whole.log()), "log")


def test_a_page_counts_by_its_latest_fetch(spark):
    link = '<a href="/food-recalls/recall-alert/a">A</a>'
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    rows = [("s", 0, at(1), 500, None), ("s", 0, at(2), 200, link), ("t", 0, at(1), 200, link), ("t", 0, at(2), 404, None)]
    pages = spark.createDataFrame(rows, "site string, page int, fetched_at timestamp, status int, html string")
    kept, sites = crawl.listing_cutoff(pages, crawl.listing_links(pages))
    assert [r.site for r in kept.collect()] == ["s"]
    assert {r.site: r.failed for r in sites.collect()} == {"s": False, "t": True}


def test_a_host_has_a_bounded_number_of_lanes(spark):
    urls = spark.range(3000).select(F.when(F.col("id") < 2500, "big").otherwise(F.concat(F.lit("h"), F.col("id") % 50)).alias("host"), F.col("id").cast("string").alias("url"))
    lanes = in_lanes(urls, "url", "host", 4, 64).select("host", F.spark_partition_id().alias("lane")).distinct().groupBy("host").agg(F.count("*").alias("n"))
    found = {r.host: r.n for r in lanes.collect()}
    assert max(found.values()) <= 4 and found["big"] > 1
