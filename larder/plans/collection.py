"""Live collection over HTTP(S): statistical CSV extracts, recall listing and
notice pages, and report files.

Requests run on the executors (``operators.fetch.fetch_http``); the number
of partitions bounds how many run at once. Every fetch result is stored as
Parquet before anything uses it, so a retried task or a second use never
requests a page again. The stored responses have the same shape as the
captured-response tables, and the same jobs process them. Endpoints and URL
templates are arguments; nothing is fetched from a built-in address.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.fetch import fetch_http
from larder.plans import crawl, downloads
from larder.sources.landing import new_run_folder, write_files
from larder.sources.observations import read_sdmx_csv

# Listing page address of a recall site, as a Python format template.
LISTING_URL = "{site}/food-recalls/recalls?items_per_page={page_size}&page={page}"


class FetchFailed(RuntimeError):
    """A request whose failure must stop the run."""


def sdmx_data_url(base: str, dataflow: str, request: dict, start_period: str) -> str:
    """SDMX REST data URL: dimensions joined by '.', codes by '+', as CSV
    from ``start_period``."""
    key = ".".join("+".join(str(c) for c in codes) for codes in request.values())
    return f"{base.rstrip('/')}/data/{dataflow}/{key}?format=csv&startPeriod={start_period}"


def _template(template: str, values: dict[str, Column]) -> Column:
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            parts.append(values[field].cast("string"))
    return F.concat(*parts)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """Write once to a fresh run folder below ``folder`` and read it back."""
    path = new_run_folder(folder)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def land_sdmx_csv(spark: SparkSession, url: str, landing: str, name: str, columns: list[str], timeout: float = 120.0) -> DataFrame:
    """Fetch one CSV extract, land it as ``landing/name`` and read it back
    with every column as text. A failed request stops the run."""
    fetched = _stored(fetch_http(spark.createDataFrame([(url, name)], "url string, name string"), timeout=timeout, parallelism=1),
                      f"{landing.rstrip('/')}_responses/{name}")
    failure = fetched.filter(F.col("error").isNotNull()).select("error").first()
    if failure is not None:
        raise FetchFailed(f"{url}: {failure.error}")
    write_files(fetched, landing, "name", "content")
    return read_sdmx_csv(spark, f"{landing.rstrip('/')}/{name}", columns)


def fetch_listing_pages(sites: DataFrame, store: str, max_pages: int = crawl.MAX_PAGES, page_size: int = crawl.PAGE_SIZE,
                        url_template: str = LISTING_URL, timeout: float = 60.0, parallelism: int = 10,
                        delay: float = 0.0) -> DataFrame:
    """Pages 0 .. max_pages-1 of every site (column ``site``), stored as
    (site, page, fetched_at, status, html). Each site row expands to its
    page numbers; the cutoff later keeps pages up to the first short one."""
    pages = sites.select("site", F.explode(F.sequence(F.lit(0), F.lit(max_pages - 1))).alias("page"))
    urls = pages.withColumn(
        "url", _template(url_template, {"site": F.col("site"), "page": F.col("page"), "page_size": F.lit(page_size)})
    )
    fetched = fetch_http(urls, timeout=timeout, parallelism=parallelism, delay=delay)
    return _stored(fetched.select("site", F.col("page").cast("int"), "fetched_at", "status", F.col("content").alias("html")), store)


def notice_fetcher(store: str, timeout: float = 60.0, parallelism: int = 10, delay: float = 0.0):
    """A function from wanted links to stored notice pages (url, fetched_at,
    status, content_type, html), each distinct url fetched once."""
    def fetch(links: DataFrame) -> DataFrame:
        urls = links.select("url").distinct()
        fetched = fetch_http(urls, timeout=timeout, parallelism=parallelism, delay=delay)
        return _stored(fetched.select("url", "fetched_at", "status", "content_type", F.col("content").alias("html")), store)
    return fetch


def collect_notices_live(spark: SparkSession, sites: DataFrame, landing: str, store_dir: str,
                         previous: DataFrame | None = None, **fetch_options) -> DataFrame:
    """Crawl each site's listing, fetch the listed notices (not those already
    landed when resuming) and land one JSON file per slug with a manifest."""
    listing_options = {k: v for k, v in fetch_options.items() if k in ("max_pages", "page_size", "url_template", "timeout", "parallelism", "delay")}
    notice_options = {k: v for k, v in fetch_options.items() if k in ("timeout", "parallelism", "delay")}
    listing = fetch_listing_pages(sites, f"{store_dir}/listing_pages", **listing_options)
    return crawl.collect_notices(
        listing, notice_fetcher(f"{store_dir}/notice_pages", **notice_options), landing, store_dir, previous=previous,
        page_size=fetch_options.get("page_size", crawl.PAGE_SIZE), max_pages=fetch_options.get("max_pages", crawl.MAX_PAGES),
    )


def collect_documents_live(sources: DataFrame, landing: str, store_dir: str, timeout: float = 120.0,
                           parallelism: int = 10) -> DataFrame:
    """Download every listed report (pos, filename, url, description), land
    successes under their file names and write the manifest."""
    fetched = fetch_http(sources.select("url").distinct(), timeout=timeout, parallelism=parallelism, as_text=False)
    responses = _stored(
        fetched.filter(F.col("status").isNotNull()).select("url", "fetched_at", "status", "content_type", F.col("content").alias("body")),
        f"{store_dir}/responses",
    )
    return downloads.collect_documents(sources, responses, landing, store_dir)
