"""Audits across the monthly and quarterly observation feeds: codes the
code lists do not know, period texts that do not parse, and repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.codes import CPI_INDEXES, INDUSTRIES, STATES
from larder.functions.codes import decode, is_known
from larder.functions.periods import is_valid_month, is_valid_quarter
from larder.plans.cpi import cpi_lines
from larder.plans.retail import SERIES_KEY, retail_lines

CPI_SERIES_KEY = ["INDEX", "REGION"]


def code_decode_audit(retail: DataFrame, cpi: DataFrame) -> DataFrame:
    """Every distinct raw code per dimension (REGION pooled over both feeds),
    its label, whether the code list knows it, and its line count."""
    codes = (
        retail.select(F.lit("REGION").alias("dimension"), F.col("REGION").alias("code"))
        .unionByName(retail.select(F.lit("INDUSTRY").alias("dimension"), F.col("INDUSTRY").alias("code")))
        .unionByName(cpi.select(F.lit("REGION").alias("dimension"), F.col("REGION").alias("code")))
        .unionByName(cpi.select(F.lit("INDEX").alias("dimension"), F.col("INDEX").alias("code")))
    )
    counts = codes.groupBy("dimension", "code").agg(F.count(F.lit(1)).alias("lines"))
    dim, code = F.col("dimension"), F.col("code")
    label = (
        F.when(dim == "REGION", decode(code, STATES))
        .when(dim == "INDUSTRY", decode(code, INDUSTRIES))
        .otherwise(decode(code, CPI_INDEXES))
    )
    known = (
        F.when(dim == "REGION", is_known(code, STATES))
        .when(dim == "INDUSTRY", is_known(code, INDUSTRIES))
        .otherwise(is_known(code, CPI_INDEXES))
    )
    return counts.select("dimension", "code", label.alias("label"), known.alias("known"), "lines")


def period_parse_audit(retail: DataFrame, cpi: DataFrame) -> DataFrame:
    """Period texts that do not parse as their feed's frequency requires,
    with line counts and the number of distinct series affected."""
    def bad(lines, source, valid, series):
        rows = lines.filter(~valid(F.col("TIME_PERIOD")))
        return rows.groupBy(F.lit(source).alias("source"), F.col("TIME_PERIOD").alias("time_period")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_distinct(F.struct(*series)).alias("series")
        )
    return bad(retail, "retail_obs", is_valid_month, SERIES_KEY).unionByName(
        bad(cpi, "cpi_obs", is_valid_quarter, CPI_SERIES_KEY)
    )


def duplicate_lines(lines: DataFrame, source: str) -> DataFrame:
    """Per source file holding identical repeated lines: lines, distinct
    lines and the extra copies. Copies are counted by a map-side combined
    aggregation over all columns, then summed per file."""
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_file.select(
        F.lit(source).alias("source"), "source_file", F.col("lines").cast("bigint"),
        F.col("distinct_lines").cast("bigint"), (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("extra_lines"),
    ).filter(F.col("extra_lines") > 0)


def duplicate_observations(retail: DataFrame, cpi: DataFrame) -> DataFrame:
    return duplicate_lines(retail, "retail_obs").unionByName(duplicate_lines(cpi, "cpi_obs"))


def code_decode_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_decode_audit(retail_lines(spark, tables_dir), cpi_lines(spark, tables_dir))


def period_parse_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_parse_audit(retail_lines(spark, tables_dir), cpi_lines(spark, tables_dir))


def duplicate_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_observations(retail_lines(spark, tables_dir), cpi_lines(spark, tables_dir))
