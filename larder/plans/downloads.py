"""Report downloads: land each listed report under its file name, record
every outcome in a manifest, and audit the download list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import host_of
from larder.operators.fetch import fetch_from_responses
from larder.session import work_dir
from larder.sources.binary import has_pdf_header
from larder.sources.landing import is_safe_name, manifest_folder, new_run_folder, write_files, write_manifest
from larder.sources.raw import raw_table

MANIFEST_SOURCE = "report download list"
FILE_FIELDS = ["filename", "url", "description", "status", "size_bytes", "error"]


def download_outcomes(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Every listed source with its fetch outcome: a success is a response
    with status 200 (content type is not checked). Only the size of each body
    takes part in the join."""
    sizes = responses.select("url", "status", F.octet_length("body").alias("size"))
    fetched = fetch_from_responses(sources, sizes, body="size")
    ok = F.col("error").isNull()
    return fetched.select(
        "pos", "filename", "url", "description",
        F.when(ok, "ok").otherwise("error").alias("status"),
        F.when(ok, F.col("content")).cast("bigint").alias("size_bytes"),
        "error",
        F.col("status").alias("http_status"),
    )


def landed_downloads(outcomes: DataFrame) -> DataFrame:
    """Per file name, the successful source with the greatest position: later
    list entries overwrite earlier ones; failures leave earlier files."""
    good = outcomes.filter((F.col("status") == "ok") & is_safe_name(F.col("filename")))
    return good.groupBy("filename").agg(F.max(F.struct("pos", "url", "size_bytes")).alias("w")).select("filename", "w.*")


def download_manifest(outcomes: DataFrame, source: str = MANIFEST_SOURCE) -> DataFrame:
    """One row: sources tried, successes, and each source's outcome in list
    order. The file list is one array by definition of the manifest; it is
    built from small structs, never the payloads."""
    entry = F.struct(F.col("pos"), *[F.col(c) for c in FILE_FIELDS])
    out = outcomes.agg(
        F.count(F.lit(1)).alias("total_pdfs"),
        F.count_if(F.col("status") == "ok").alias("successful"),
        F.array_sort(F.collect_list(entry)).alias("files"),
    )
    return out.select(
        F.lit(source).alias("source"), "total_pdfs", "successful",
        F.transform("files", lambda e: F.struct(*[e[c].alias(c) for c in FILE_FIELDS])).alias("files"),
        F.current_timestamp().cast("string").alias("download_timestamp"),
    )


def collect_documents(sources: DataFrame, responses: DataFrame, landing: str, store_dir: str) -> DataFrame:
    """Land every successfully downloaded report under its file name and
    write the manifest beside the landing folder; returns the landed files.
    Bodies are joined only to the files that are written."""
    spark = sources.sparkSession
    run = new_run_folder(store_dir)
    download_outcomes(sources, responses).write.parquet(f"{run}/outcomes")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    landed = landed_downloads(outcomes)
    write_files(landed.join(responses.select("url", "body"), "url"), landing, "filename", "body")
    write_manifest(download_manifest(outcomes), manifest_folder(landing))
    return landed


def download_failures_by_host(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Sources per host and kind of outcome: no_response, http_error,
    not_pdf (status 200 but no PDF header) or ok."""
    answered = responses.select(F.col("url").alias("r_url"), "status", has_pdf_header(F.col("body")).alias("pdf"))
    joined = sources.join(answered, sources["url"] == answered["r_url"], "left")
    kind = (
        F.when(F.col("r_url").isNull(), "no_response")
        .when(F.col("status") != 200, "http_error")
        .when(~F.col("pdf"), "not_pdf")
        .otherwise("ok")
    )
    return joined.groupBy(host_of(F.col("url")).alias("host"), kind.alias("kind")).agg(F.count(F.lit(1)).alias("sources"))


def document_sources_validation(sources: DataFrame) -> DataFrame:
    """Flag bad URLs, missing descriptions, unusable file names and file
    names shared with other sources. Sharing is counted by aggregation and
    joined back, so a very common file name does not end up in one task."""
    shared = sources.groupBy(F.col("filename").alias("__name")).agg((F.count(F.lit(1)) - 1).alias("shared_filename"))
    name = F.col("filename")
    joined = sources.join(shared, name.eqNullSafe(F.col("__name")), "left")
    return joined.select(
        "pos", "filename", "url",
        (~F.coalesce(F.col("url").rlike(r"^https?://[^/]"), F.lit(False))).alias("bad_url"),
        F.coalesce(F.col("description").rlike(r"(?U)\A\s*\z"), F.lit(True)).alias("missing_description"),
        F.col("shared_filename").cast("bigint"),
        (name.isin("", ".", "..") | name.contains("/") | ~F.lower(name).endswith(".pdf")).alias("bad_name"),
    )


# ---------------------------------------------------------------- jobs over a table folder

def sources_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "document_sources")


def responses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "download_responses")


def collect_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = work_dir(spark, "collect_documents")
    return collect_documents(sources_table(spark, tables_dir), responses_table(spark, tables_dir), f"{folder}/landing", f"{folder}/store")


def download_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return download_manifest(download_outcomes(sources_table(spark, tables_dir), responses_table(spark, tables_dir)))


def download_failures_by_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return download_failures_by_host(sources_table(spark, tables_dir), responses_table(spark, tables_dir))


def document_sources_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_sources_validation(sources_table(spark, tables_dir))
