"""Whole flows from fetched pages and files to structured tables: collect,
land, scan the landing folder, and store what was read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans import crawl, downloads, recalls, reports
from larder.sources.binary import read_binary_files
from larder.sources.tables import TableStore


def recalls_from_crawl(listing_pages: DataFrame, notice_pages: DataFrame, store: TableStore) -> DataFrame:
    """Crawl the listings into a new landing folder of ``store`` and structure
    the notice files found there. The tables ``recall_bronze``,
    ``food_recalls`` and ``failed_listings`` (sites without a usable listing)
    are stored."""
    spark, landing, runs = store.spark, f"{store.root}/notices", f"{store.root}/runs"
    crawl.collect_notices(listing_pages, notice_pages, landing, runs)
    store.save(
        spark.read.parquet(f"{runs}/run-*/sites").filter("failed"), "failed_listings", "Sites whose recall listing could not be read"
    )
    landed = crawl.landed_notice_records(spark, landing).select(*recalls.BRONZE_COLUMNS)
    return recalls.save_recalls(store, store.save(landed, "recall_bronze", recalls.BRONZE_COMMENT, recalls.BRONZE_RULES))


def documents_from_downloads(sources: DataFrame, responses: DataFrame, store: TableStore) -> DataFrame:
    """Land the downloaded reports in a new folder of ``store`` and extract the
    text of every page found there. The tables ``report_bronze`` and
    ``grocery_documents`` are stored."""
    landing = f"{store.root}/reports"
    downloads.collect_documents(sources, responses, landing, f"{store.root}/runs")
    bronze = store.save(
        reports.report_bronze(read_binary_files(store.spark, landing)), "report_bronze", reports.BRONZE_COMMENT, reports.BRONZE_RULES
    )
    return reports.save_documents(store, bronze)


def recalls_from_crawl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recalls_from_crawl(
        crawl.listing_pages_table(spark, tables_dir), crawl.notice_pages_table(spark, tables_dir), TableStore.for_job(spark, "recalls_from_crawl")
    )


def documents_from_downloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents_from_downloads(
        downloads.sources_table(spark, tables_dir), downloads.responses_table(spark, tables_dir), TableStore.for_job(spark, "documents_from_downloads")
    )
