"""Recall crawl: listing links, the paging cutoff, notice details, landed
JSON records with a manifest, and audits of the crawl.

The crawl is a set of Spark jobs over tables of fetched pages: every listing
page and every notice page is a row, parsed once on the executors; records
are joined to responses, de-duplicated by aggregation and landed by tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import is_landable_slug, resolve_href, url_slug
from larder.operators.fetch import fetch_from_responses
from larder.operators.html import html_detail, html_links
from larder.operators.spread import spread_for_python
from larder.session import SMALL_FILES, checkpoint_root, settings, work_dir
from larder.sources.file_sink import finish_landings
from larder.sources.landing import manifest_folder, new_run_folder, write_files, write_manifest
from larder.sources.raw import raw_table
from larder.sources.records import read_record_files, records_from_files

RECALL_LINK = "/food-recalls/recall-alert/"
LISTING_PATH = "/food-recalls/recalls"
PAGE_SIZE = 100
MAX_PAGES = 20
LINK_COLUMNS = ["site", "page", "pos", "url", "title"]
RECORD_COLUMNS = ["slug", "url", "title", "full_text", "publication_date", "failed"]


def _ok_page(status: Column, html: Column) -> Column:
    return (status == 200) & html.isNotNull()


def listing_links(listing_pages: DataFrame, needle: str = RECALL_LINK) -> DataFrame:
    """Recall links of every fetched listing page, resolved against the site,
    first link per url on each page, numbered from 0 in document order.

    Pages are parsed where they are read; only their links are shuffled. Of
    repeated fetches of a page the latest counts."""
    ok = _ok_page(F.col("status"), F.col("html"))
    parsed = spread_for_python(listing_pages).select(
        "site", "page", "fetched_at", "status", html_links(F.when(ok, F.col("html"))).alias("found"), ok.alias("ok")
    )
    wanted = F.transform(
        F.filter("found", lambda x: x["href"].contains(needle)),
        lambda x: F.struct(resolve_href(x["href"], F.col("site")).alias("url"), x["title"].alias("title")),
    )
    latest = parsed.withColumn("links", F.when(F.col("ok"), wanted)).groupBy("site", "page").agg(
        F.max(F.struct("fetched_at", "status", "links"))["links"].alias("links")
    )
    firsts = latest.select("site", "page", F.posexplode("links").alias("i", "link")).groupBy("site", "page", "link.url").agg(
        F.min(F.struct("i", "link.title")).alias("first")
    )
    in_page = Window.partitionBy("site", "page").orderBy("first.i")
    return firsts.select("site", "page", (F.row_number().over(in_page) - 1).alias("pos"), "url", "first.title")


def _contiguous_from_zero(pages: DataFrame, flag: str) -> DataFrame:
    """Per site, how many pages 0, 1, 2 ... in a row have ``flag`` true."""
    flagged = pages.filter(F.col(flag)).select("site", "page")
    w = Window.partitionBy("site").orderBy("page")
    ranked = flagged.withColumn("rn", F.row_number().over(w) - 1)
    return ranked.groupBy("site").agg(F.count_if(F.col("page") == F.col("rn")).alias(flag + "_run"))


def listing_cutoff(listing_pages: DataFrame, links: DataFrame, page_size: int = PAGE_SIZE, max_pages: int = MAX_PAGES):
    """Keep each site's links up to and including the first page with fewer
    than ``page_size`` links, at most ``max_pages`` pages.

    Returns ``(kept_links, sites)``; ``sites`` has per site the cutoff page
    and ``failed``: true when a page up to the cutoff was not fetched with
    status 200 and html, in which case the site keeps no links."""
    # Only the fetch outcome of each page is needed here, not its markup.
    pages = (
        listing_pages.filter((F.col("page") >= 0) & (F.col("page") < max_pages))
        .select("site", "page", "fetched_at", "status", F.col("html").isNotNull().alias("has_html"))
        .groupBy("site", "page").agg(F.max(F.struct("fetched_at", "status", "has_html")).alias("p"))
        .select("site", "page", "p.status", "p.has_html")
    )
    counts = links.filter(F.col("page") < max_pages).groupBy("site", "page").agg(F.count(F.lit(1)).alias("n"))
    full = counts.filter(F.col("n") >= page_size).withColumn("full", F.lit(True))
    ok = pages.filter((F.col("status") == 200) & F.col("has_html")).select("site", "page").withColumn("ok", F.lit(True))
    full_run = _contiguous_from_zero(full, "full")
    ok_run = _contiguous_from_zero(ok, "ok")
    sites = (
        listing_pages.select("site").distinct()
        .join(full_run, "site", "left")
        .join(ok_run, "site", "left")
        .select(
            "site",
            F.least(F.coalesce(F.col("full_run"), F.lit(0)), F.lit(max_pages - 1)).alias("cutoff"),
            F.coalesce(F.col("ok_run"), F.lit(0)).alias("ok_run"),
        )
        .select("site", "cutoff", (F.col("ok_run") <= F.col("cutoff")).alias("failed"))
    )
    kept = links.join(sites.filter(~F.col("failed")), "site").filter(F.col("page") <= F.col("cutoff"))
    return kept.select(*LINK_COLUMNS), sites


def notice_detail_extract(notice_pages: DataFrame) -> DataFrame:
    """Main text and publication date of every notice page fetched with
    status 200 and html."""
    return _details(spread_for_python(notice_pages.filter(_ok_page(F.col("status"), F.col("html")))))


def _details(ok_pages: DataFrame) -> DataFrame:
    return ok_pages.select("url", html_detail(F.col("html")).alias("d")).select("url", "d.full_text", "d.publication_date")


def crawl_records(cutoff_links: DataFrame, notice_pages: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One record per kept listing link (a url on two pages gives two),
    answered from the fetched notice pages. A failed fetch gives empty text,
    no date, ``failed`` and an error text. Pages whose ``url`` is in ``landed``
    are left out."""
    if landed is None:
        details = notice_detail_extract(notice_pages)
    else:
        # Spread as they are read: to count the partitions of a join would run it.
        ok = spread_for_python(notice_pages.filter(_ok_page(F.col("status"), F.col("html"))))
        details = _details(ok.join(landed, "url", "left_anti"))
        notice_pages = notice_pages.join(landed, "url", "left_anti")
    # Only the status and whether a page arrived cross the join; the page
    # itself is parsed where it is read and only its text is joined.
    responses = notice_pages.select("url", "status", F.when(F.col("html").isNotNull(), F.lit(b"")).alias("arrived"))
    fetched = fetch_from_responses(cutoff_links, responses, body="arrived").drop("content")
    joined = fetched.join(details, "url", "left")
    failed = F.col("error").isNotNull()
    return joined.select(
        *LINK_COLUMNS,
        F.when(failed, F.lit("")).otherwise(F.col("full_text")).alias("full_text"),
        F.when(~failed, F.col("publication_date")).alias("publication_date"),
        failed.alias("failed"),
        "error",
    )


def record_json(url: Column, title: Column, full_text: Column, publication_date: Column, error: Column) -> Column:
    """The landed JSON text of a record: absent fields omitted, non-ASCII
    characters kept as they are."""
    return F.to_json(
        F.struct(
            url.alias("url"), title.alias("title"), full_text.alias("full_text"),
            publication_date.alias("publication_date"), error.alias("error"),
        ),
        {"ignoreNullFields": "true"},
    )


def landed_records(records: DataFrame) -> DataFrame:
    """One record per slug, as the landing folder keeps it: the record with
    the greatest (page, pos), then site; unusable slugs are not landed."""
    slugged = records.withColumn("slug", url_slug(F.col("url"))).filter(is_landable_slug(F.col("slug")))
    best = F.max(F.struct("page", "pos", "site", "url", "title", "full_text", "publication_date", "failed", "error"))
    return slugged.groupBy("slug").agg(best.alias("r")).select(
        "slug", "r.url", "r.title", "r.full_text", "r.publication_date", "r.failed", "r.error"
    )


def scrape_manifest(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site that was not failed: records fetched (a url on two pages
    counts twice), failed fetches and the run time."""
    ok_sites = sites.filter(~F.col("failed")).select("site")
    counts = records.groupBy("site").agg(F.count(F.lit(1)).alias("total_recalls"), F.count_if("failed").alias("errors"))
    return ok_sites.join(counts, "site", "left").select(
        F.concat(F.col("site"), F.lit(LISTING_PATH)).alias("source"),
        F.coalesce(F.col("total_recalls"), F.lit(0)).cast("bigint").alias("total_recalls"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("bigint").alias("errors"),
        F.current_timestamp().cast("string").alias("scrape_timestamp"),
    )


def collect_notices(listing_pages: DataFrame, notice_pages, landing: str, store_dir: str,
                    previous: DataFrame | None = None, page_size: int = PAGE_SIZE, max_pages: int = MAX_PAGES) -> DataFrame:
    """Crawl, land one JSON file per slug in ``landing`` and write the run
    manifest beside it; returns the landed records.

    ``notice_pages`` is a table of fetched notice pages, or a function that
    fetches the pages of the links it is given and returns that table.
    ``previous`` (landed records of an interrupted run, as read back from
    the landing folder) makes the crawl resume: a url already landed without
    error is not fetched again, failed ones are. Records are stored as
    Parquet in ``store_dir`` before landing, so tasks that write files never
    recompute the crawl."""
    spark = listing_pages.sparkSession
    checkpoint_root(spark)
    # Parsed once: the links feed both the page counts and the kept rows.
    parsed = listing_links(listing_pages).checkpoint()
    links, sites = listing_cutoff(listing_pages, parsed, page_size, max_pages)
    run = new_run_folder(store_dir)
    if previous is not None:
        done = previous.filter(F.col("error").isNull()).select("url", "title", "full_text", "publication_date").dropDuplicates(["url"])
        # Stored, as it is used several times and each would read all landed files.
        with settings(spark, SMALL_FILES):
            done.write.parquet(f"{run}/done")
        done = spark.read.parquet(f"{run}/done")
        todo = links.join(done.select("url"), "url", "left_anti")
        if callable(notice_pages):
            fresh = crawl_records(links, notice_pages(todo))
        else:
            fresh = crawl_records(links, notice_pages, landed=done.select("url"))
        reused = links.join(done.withColumnRenamed("title", "landed_title"), "url").select(
            *LINK_COLUMNS, "full_text", "publication_date", F.lit(False).alias("failed"), F.lit(None).cast("string").alias("error")
        )
        fresh = fresh.join(done.select("url"), "url", "left_anti")
        records = fresh.select(*reused.columns).unionByName(reused)
    else:
        records = crawl_records(links, notice_pages(links) if callable(notice_pages) else notice_pages)
    records.write.parquet(f"{run}/records")
    sites.write.parquet(f"{run}/sites")
    records = spark.read.parquet(f"{run}/records")
    sites = spark.read.parquet(f"{run}/sites")
    landed = landed_records(records)
    landed.write.parquet(f"{run}/landed")
    landed = spark.read.parquet(f"{run}/landed")
    payload = record_json(F.col("url"), F.col("title"), F.col("full_text"), F.col("publication_date"), F.col("error"))
    write_files(landed.select(F.concat(F.col("slug"), F.lit(".json")).alias("name"), payload.alias("json")), landing, "name", "json")
    write_manifest(scrape_manifest(records, sites), manifest_folder(landing))
    return landed.select(*RECORD_COLUMNS)


def landed_notice_records(spark: SparkSession, landing: str) -> DataFrame:
    """Records already in a landing folder, for resuming a crawl. What a stopped
    run had committed but not yet moved there counts as well."""
    finish_landings(spark, landing)
    files = read_record_files(spark, landing)
    return records_from_files(files)


def cross_page_duplicate_links(cutoff_links: DataFrame) -> DataFrame:
    """Urls listed on two or more pages of a site."""
    out = cutoff_links.groupBy("site", "url").agg(
        F.count_distinct("page").alias("pages"), F.min("page").alias("first_page"), F.max("page").alias("last_page")
    )
    return out.filter(F.col("pages") >= 2)


def slug_collisions(cutoff_links: DataFrame) -> DataFrame:
    """Slugs (landing file names) shared by two or more distinct urls."""
    distinct = cutoff_links.select(url_slug(F.col("url")).alias("slug"), "url").distinct()
    # Urls are gathered only for the few slugs that collide.
    shared = distinct.groupBy("slug").agg(F.count(F.lit(1)).alias("urls")).filter(F.col("urls") >= 2)
    return distinct.join(shared, "slug").groupBy("slug", "urls").agg(F.sort_array(F.collect_list("url")).alias("url_list"))


def crawl_fetch_outcomes(cutoff_links: DataFrame, notice_pages: DataFrame) -> DataFrame:
    """Per site, detail fetches by outcome; the five parts sum to ``fetched``."""
    pages = notice_pages.select("url", "status", F.col("html").isNotNull().alias("has_html"))
    joined = cutoff_links.join(pages, "url", "left")
    status = F.col("status")
    ok = (status == 200) & F.col("has_html")
    return joined.groupBy("site").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(ok).alias("ok"),
        F.count_if(status == 404).alias("not_found"),
        F.count_if(status.between(500, 599)).alias("server_error"),
        F.count_if(status.isNull()).alias("no_response"),
        F.count_if(status.isNotNull() & ~F.coalesce(ok, F.lit(False)) & (status != 404) & ~status.between(500, 599)).alias("other"),
    )


# ---------------------------------------------------------------- jobs over a table folder

def listing_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "listing_pages")


def notice_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "notice_pages")


def cutoff_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept links and site outcomes; pages are parsed once, the links
    checkpointed to the session's checkpoint folder."""
    checkpoint_root(spark)
    pages = listing_pages_table(spark, tables_dir)
    return listing_cutoff(pages, listing_links(pages).checkpoint())


def listing_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_links(listing_pages_table(spark, tables_dir))


def listing_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept links; the sites whose listing failed are stored beside them."""
    kept, sites = cutoff_from_tables(spark, tables_dir)
    folder = work_dir(spark, "listing_cutoff")
    sites.filter("failed").write.parquet(f"{folder}/failed_sites")
    return kept


def notice_detail_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notice_detail_extract(notice_pages_table(spark, tables_dir))


def collect_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = work_dir(spark, "collect_notices")
    return collect_notices(
        listing_pages_table(spark, tables_dir), notice_pages_table(spark, tables_dir), f"{folder}/landing", f"{folder}/store"
    )


def crawl_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = cutoff_from_tables(spark, tables_dir)
    return crawl_records(kept, notice_pages_table(spark, tables_dir))


def notice_records_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = landed_records(crawl_records_from_tables(spark, tables_dir))
    payload = record_json(F.col("url"), F.col("title"), F.col("full_text"), F.col("publication_date"), F.col("error"))
    return landed.select("slug", payload.alias("json"))


def scrape_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, sites = cutoff_from_tables(spark, tables_dir)
    return scrape_manifest(crawl_records(kept, notice_pages_table(spark, tables_dir)), sites)


def cross_page_duplicate_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_page_duplicate_links(cutoff_from_tables(spark, tables_dir)[0])


def slug_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slug_collisions(cutoff_from_tables(spark, tables_dir)[0])


def crawl_fetch_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_fetch_outcomes(cutoff_from_tables(spark, tables_dir)[0], notice_pages_table(spark, tables_dir))
