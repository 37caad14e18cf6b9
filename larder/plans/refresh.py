"""Refresh all ten datasets from the raw tables, in dependency order, and
report passed and failed rows for every named rule.

Each dataset is written as a named, commented table and read back from
storage by the datasets that depend on it. Rule counts are observed while
each table is written, so checking adds no pass over the data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from larder.plans import cpi, recalls, reports, retail
from larder.sources.tables import TableStore


def refresh_all(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """Build bronze, silver and gold for the four feeds, each dataset from
    the stored tables it depends on; return the rule report.

    The feeds do not depend on each other, so their chains run side by side
    (one thread each submits its jobs); within a chain every dataset is
    written before the next one reads it."""
    def retail_chain():
        bronze = retail.retail_bronze_ingest_job(spark, tables_dir, store)
        retail.save_summary(store, retail.save_turnover(store, bronze))

    def cpi_chain():
        bronze = cpi.cpi_bronze_ingest_job(spark, tables_dir, store)
        cpi.save_inflation(store, cpi.save_index(store, bronze))

    def recall_chain():
        recalls.save_recalls(store, recalls.recall_bronze_ingest_job(spark, tables_dir, store))

    def report_chain():
        reports.save_documents(store, reports.report_bronze_ingest_job(spark, tables_dir, store))

    chains = [retail_chain, cpi_chain, recall_chain, report_chain]
    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        for future in [pool.submit(chain) for chain in chains]:
            future.result()
    return store.quality_report()


def refresh_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_all(spark, tables_dir, TableStore.for_job(spark, "refresh"))
