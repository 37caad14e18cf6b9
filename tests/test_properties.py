"""Properties of the jobs: plans keep filters at the scan and share window
shuffles; results do not depend on ANSI mode or partitioning; rule counts
add up; writes read back unchanged."""

from __future__ import annotations

import os
import re
import urllib.request

from pyspark.sql import functions as F

from larder.operators.fetch import fetch_http
from larder.operators.quality import rule_counts
from larder.plans import retail
from larder.sources.observations import RETAIL_COLUMNS, read_sdmx_csv
from larder.sources.tables import TableStore
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_scan_gets_filters_and_pruned_columns(spark):
    bronze = retail.retail_bronze(retail.retail_lines(spark, tables_dir("sf0.01")))
    plan = plan_text(bronze.select("TIME_PERIOD"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for f in ["GreaterThanOrEqual(TIME_PERIOD,2010-01)", "EqualTo(MEASURE,M1)", "In(INDUSTRY, [20,41,42,43,44,45])", "EqualTo(FREQ,M)"]:
        assert f in pushed
    series = retail.retail_series_coverage(retail.retail_lines(spark, tables_dir("sf0.01")))
    read_schema = [line for line in plan_text(series).splitlines() if "ReadSchema" in line][0]
    assert "OBS_COMMENT" not in read_schema and "DATAFLOW" not in read_schema


def test_summary_windows_share_one_shuffle(spark):
    turnover = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "retail_obs.parquet")).select(
        F.col("REGION").alias("state"), F.col("INDUSTRY").alias("industry"),
        F.to_date(F.concat("TIME_PERIOD", F.lit("-01"))).alias("month"), F.lit(1.0).alias("turnover_millions"),
        F.lit(2024).alias("year"), F.lit(1).alias("quarter"),
    )
    plan = plan_text(retail.retail_summary(turnover))
    nodes = [line.split(" ", 1)[1] for line in plan.splitlines() if re.match(r"^\(\d+\) ", line)]
    assert nodes.count("Exchange") == 1 and nodes.count("Sort") == 1 and nodes.count("Window") == 1


def test_results_do_not_depend_on_ansi_mode_or_partitioning(spark):
    lines = retail.retail_lines(spark, tables_dir("odd"))
    expected = rows_of_spark(retail.retail_summary(retail.retail_turnover(retail.retail_bronze(lines))))
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = rows_of_spark(retail.retail_summary(retail.retail_turnover(retail.retail_bronze(lines.repartition(7)))))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    one = rows_of_spark(retail.retail_summary(retail.retail_turnover(retail.retail_bronze(lines.coalesce(1)))))
    assert_same_rows(off, expected, "ansi off")
    assert_same_rows(one, expected, "one partition")


def test_passed_plus_failed_is_rows(spark):
    turnover = retail.turnover_from_tables(spark, tables_dir("odd"))
    rows = turnover.count()
    for r in rule_counts(turnover, retail.TURNOVER_RULES).collect():
        assert r.passed + r.failed == rows


def test_windows_keep_row_count(spark):
    turnover = retail.turnover_from_tables(spark, tables_dir("odd"))
    assert retail.retail_summary(turnover).count() == turnover.count()
    assert retail.retail_summary_calendar(turnover).count() == turnover.count()


def test_store_round_trip_with_comment_and_rules(spark):
    store = TableStore.for_job(spark, "test_store")
    df = retail.turnover_from_tables(spark, tables_dir("sf0.001"))
    back = store.save(df, "turnover", "Clean monthly turnover", retail.TURNOVER_RULES)
    assert_same_rows(rows_of_spark(back), rows_of_spark(df), "round trip")
    assert store.comment("turnover") == "Clean monthly turnover"
    report = {(r.dataset, r.rule): (r.passed, r.failed) for r in store.quality_report().collect()}
    expected = {("turnover", r.rule): (r.passed, r.failed) for r in rule_counts(df, retail.TURNOVER_RULES).collect()}
    assert report == expected


def test_csv_lines_round_trip_as_text(spark, tmp_path):
    lines = retail.retail_lines(spark, tables_dir("odd"))
    (lines.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "csv")))
    back = read_sdmx_csv(spark, str(tmp_path / "csv"), RETAIL_COLUMNS)
    assert dict(back.dtypes)["REGION"] == "string" and dict(back.dtypes)["landed_at"] == "timestamp"
    assert back.count() == lines.count()
    assert back.filter("REGION = ' 2'").count() == lines.filter("REGION = ' 2'").count()


def test_fetch_http_reports_errors_as_rows(spark, tmp_path):
    page = tmp_path / "page.html"
    page.write_text("<main>hello</main>", encoding="utf-8")
    urls = spark.createDataFrame([(urllib.request.pathname2url(str(page)),), ("missing",)], "path string").select(
        F.concat(F.lit("file://"), F.col("path")).alias("url")
    )
    got = {r.url.endswith("page.html"): (r.content, r.error is None) for r in fetch_http(urls, parallelism=2).collect()}
    assert got[True] == ("<main>hello</main>", True)
    assert got[False][0] is None and not got[False][1]


def test_results_do_not_depend_on_session_time_zone(spark):
    from larder.plans import recalls

    d = tables_dir("sf0.01")
    jobs = [retail.retail_late_lines_job, retail.retail_as_of_job, recalls.recall_landing_lag_job, recalls.recalls_by_month_job]
    utc = [rows_of_spark(job(spark, d)) for job in jobs]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        other = [rows_of_spark(job(spark, d)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for a, b, job in zip(other, utc, jobs):
        assert_same_rows(a, b, job.__name__)
