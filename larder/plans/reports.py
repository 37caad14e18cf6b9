"""Industry reports: the bronze scan of landed PDFs, page text, and
inventories of the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import basename
from larder.operators.pdf import Extractor, pdf_pages
from larder.operators.spread import spread_for_python
from larder.sources.binary import has_pdf_header, has_pdf_trailer, is_report_name
from larder.sources.raw import raw_table
from larder.sources.tables import TableStore

BRONZE_RULES = {"valid_content": "length > 0"}
DOCUMENT_RULES = {"has_text": "page_text IS NOT NULL AND length(page_text) > 10"}
BRONZE_COMMENT = "Landed report PDFs as whole binary files with name, size and modification time"
DOCUMENTS_COMMENT = "Report page text, one row per non-empty page, numbered from 1"
BRONZE_COLUMNS = ["path", "filename", "length", "modified_at", "content"]


def report_bronze(files: DataFrame) -> DataFrame:
    """Non-empty '.pdf' files not starting with '_', with name, size and
    modification time; the bytes unchanged."""
    kept = files.filter(is_report_name(F.col("path")) & (F.col("length") > 0))
    return kept.select(
        "path",
        basename(F.col("path")).alias("filename"),
        "length",
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def with_pages(bronze: DataFrame, extract: Extractor | None = None) -> DataFrame:
    """Each report with its page texts and any extraction error; the bytes
    are dropped right after parsing."""
    parsed = spread_for_python(bronze).select("path", "filename", "length", pdf_pages(F.col("content"), extract).alias("p"))
    return parsed.select("path", "filename", "length", F.col("p.pages").alias("pages"), F.col("p.error").alias("error"))


def grocery_documents(bronze: DataFrame, extract: Extractor | None = None) -> DataFrame:
    """One row per non-empty page, numbered from 1 before blank pages are
    dropped, so numbering keeps the gaps. ``extract`` turns the bytes of a
    file into the text of its pages (see ``pdf_pages``)."""
    paged = with_pages(bronze, extract)
    exploded = paged.select(
        "filename",
        F.col("path").alias("source_path"),
        F.col("length").alias("file_size_bytes"),
        F.posexplode_outer("pages").alias("pos", "page_text"),
    )
    return exploded.filter(F.col("page_text").isNotNull() & (F.col("page_text") != "")).select(
        "filename", "source_path", "file_size_bytes", (F.col("pos") + 1).cast("int").alias("page_number"), "page_text"
    )


def report_page_counts(bronze: DataFrame) -> DataFrame:
    """Pages, text-bearing pages and pages over 10 characters per report;
    ``readable`` is false (with the error) when no page can be read."""
    paged = with_pages(bronze)
    return paged.select(
        "path", "filename", "length",
        F.size("pages").cast("bigint").alias("pages"),
        F.size(F.filter("pages", lambda t: t != "")).cast("bigint").alias("text_pages"),
        F.size(F.filter("pages", lambda t: F.length(t) > 10)).cast("bigint").alias("long_text_pages"),
        F.col("error").isNull().alias("readable"),
        "error",
    )


def report_file_inventory(files: DataFrame) -> DataFrame:
    """Every landed file: taken by the bronze scan or not, PDF header and
    trailer present or not, and its size."""
    return files.select(
        "path",
        basename(F.col("path")).alias("filename"),
        "length",
        (is_report_name(F.col("path")) & (F.col("length") > 0)).alias("scanned"),
        has_pdf_header(F.col("content")).alias("pdf_header"),
        has_pdf_trailer(F.col("content")).alias("pdf_trailer"),
    )


# ---------------------------------------------------------------- jobs over a table folder

def report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "report_files")


def report_bronze_ingest_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_job(spark, "report_bronze_ingest")
    return store.save(
        report_bronze(report_files(spark, tables_dir)), "report_bronze", BRONZE_COMMENT, BRONZE_RULES,
        dataset="report_bronze_ingest",
    )


def save_documents(store: TableStore, bronze: DataFrame) -> DataFrame:
    return store.save(grocery_documents(bronze), "grocery_documents", DOCUMENTS_COMMENT, DOCUMENT_RULES)


def grocery_documents_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the page-text table, counting its rule."""
    store = store or TableStore.for_job(spark, "grocery_documents")
    return save_documents(store, report_bronze(report_files(spark, tables_dir)))


def report_page_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_page_counts(report_bronze(report_files(spark, tables_dir)))


def report_file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_file_inventory(report_files(spark, tables_dir))
