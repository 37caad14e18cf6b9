"""Crawling recall sites in waves.

A crawl keeps the addresses still to be asked for and the answers it got, both as
versioned tables. Each wave takes one part of the addresses, and its answers are
stored before the next wave begins. A crawl that is stopped goes on from there
and asks again for one wave at most.

Listings come first, one page of every site per wave, and a site drops out after
its first page that isn't full. The notices listed up to there follow, a bounded
number of each site per wave.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.fetch import fetch_http
from larder.plans.crawl import LISTING_PATH, MAX_PAGES, PAGE_SIZE, listing_cutoff, listing_links, listing_pages_table, notice_pages_table
from larder.session import work_dir
from larder.sources.versions import VersionedTable

#: Notices of one site in a wave, about.
WAVE_SIZE = 1000
#: Requests that a site gets at once.
PER_SITE = 10

Ask = Callable[[DataFrame], DataFrame]


class WaveCrawl:
    """A crawl of ``sites`` (column ``site``) whose state lies below ``folder``.

    ``ask`` fetches addresses (``site``, ``kind``, ``page``, ``url``) and adds ``fetched_at``,
    ``status`` and ``html``, null for those without an answer."""

    def __init__(self, spark: SparkSession, folder: str, sites: DataFrame, ask: Ask, page_size: int = PAGE_SIZE,
                 max_pages: int = MAX_PAGES, wave_size: int = WAVE_SIZE):
        self.sites, self.ask = sites, ask
        self.page_size, self.max_pages, self.wave_size = page_size, max_pages, wave_size
        address = "site string, kind string, page int, url string"
        self.frontier = VersionedTable(spark, f"{folder}/frontier", address)
        self.answers = VersionedTable(spark, f"{folder}/answers", f"{address}, fetched_at timestamp, status int, html string")
        self.failed = VersionedTable(spark, f"{folder}/failed_sites", "site string")

    def _listing(self, sites: DataFrame, page: int) -> DataFrame:
        url = F.concat("site", F.lit(f"{LISTING_PATH}?items_per_page={self.page_size}&page={page}"))
        return sites.select("site", F.lit("listing").alias("kind"), F.lit(page).alias("page"), url.alias("url"))

    def _plan(self, wave: str, addresses: DataFrame) -> None:
        self.frontier.publish({wave: path for path in self.frontier.write(addresses).values()})

    def _plan_notices(self) -> None:
        """Deal the notices listed before each site's cutoff to waves, and report
        the sites whose listing failed."""
        pages = self.answers.read()
        kept, sites = listing_cutoff(pages, listing_links(pages).checkpoint(), self.page_size, self.max_pages)
        self.failed.publish(self.failed.write(sites.filter("failed").select("site")))
        notices = kept.groupBy("site", "url").agg(F.lit("notice").alias("kind"), F.min("page").alias("page")).select("site", "kind", "page", "url")
        notices = notices.checkpoint()
        most = notices.groupBy("site").count().agg(F.max("count")).first()[0] or 0
        wave = F.format_string("notice-%06d", F.pmod(F.xxhash64("url"), F.lit(most // self.wave_size + 1)))
        self.frontier.publish(self.frontier.write(notices, wave), label="complete")

    def run(self, max_waves: int | None = None) -> int:
        """Go on with the crawl, to its end or for ``max_waves`` waves. Returns the
        number of waves asked for."""
        asked = 0
        if not self.frontier.versions():
            self._plan("listing-000000", self._listing(self.sites.select("site").distinct(), 0))
        while True:
            waiting = sorted(set(self.frontier.parts()) - set(self.answers.parts()))
            if waiting:
                if asked == max_waves:
                    return asked
                found = self.ask(self.frontier.read(parts=waiting[:1])).select("site", "kind", "page", "url", "fetched_at", "status", "html")
                self.answers.publish({waiting[0]: path for path in self.answers.write(found).values()})
                asked += 1
            elif self.frontier.label() == "complete":
                return asked
            else:
                self._plan_after(self.frontier.parts()[-1])

    def _plan_after(self, wave: str) -> None:
        """The next listing page of the sites whose page in ``wave`` was full, or the notices."""
        page = int(wave.removeprefix("listing-"))
        links = listing_links(self.answers.read(parts=[wave])).groupBy("site").count()
        full = links.filter(F.col("count") >= self.page_size).select("site").checkpoint()
        if page + 1 == self.max_pages or full.isEmpty():
            self._plan_notices()
        else:
            self._plan(f"listing-{page + 1:06d}", self._listing(full, page + 1))

    def log(self) -> DataFrame:
        """Every address asked for, with the ``status`` of its answer and whether a
        page came (``ok``)."""
        ok = F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))
        return self.answers.read().select("site", "kind", "url", "status", ok.alias("ok"))


def ask_captured(listing_pages: DataFrame, notice_pages: DataFrame) -> Ask:
    """Answers addresses from tables of captured pages, the latest of each."""
    def ask(addresses: DataFrame) -> DataFrame:
        # Only pages that were asked for are compared.
        listings = addresses.filter("kind = 'listing'").join(listing_pages, ["site", "page"], "left")
        notices = addresses.filter("kind = 'notice'").join(notice_pages, "url", "left")
        answers = [found.select(*addresses.columns, "fetched_at", "status", "html") for found in (listings, notices)]
        latest = answers[0].unionByName(answers[1]).groupBy(*addresses.columns).agg(F.max(F.struct("fetched_at", "status", "html")).alias("answer"))
        return latest.select(*addresses.columns, "answer.*")

    return ask


def ask_http(timeout: float = 60.0, delay: float = 0.0, per_site: int = PER_SITE, parallelism: int = 100) -> Ask:
    """Fetches addresses over HTTP(S), at most ``per_site`` of a site at once."""

    def ask(addresses: DataFrame) -> DataFrame:
        return fetch_http(addresses, timeout=timeout, delay=delay, host="site", per_host=per_site, parallelism=parallelism).withColumnRenamed("content", "html")

    return ask


def notice_crawl_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl all sites from captured pages, with a stop after two waves."""
    listing_pages = listing_pages_table(spark, tables_dir)
    folder, ask = work_dir(spark, "notice_crawl"), ask_captured(listing_pages, notice_pages_table(spark, tables_dir))
    WaveCrawl(spark, folder, listing_pages, ask).run(max_waves=2)
    crawl = WaveCrawl(spark, folder, listing_pages, ask)
    crawl.run()
    return crawl.log()
