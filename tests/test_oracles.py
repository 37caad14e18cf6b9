"""Each query's result at sf0.01 equals an independent DuckDB statement of
what it returns."""

from __future__ import annotations

import pytest

from larder.plans import (
    audits,
    audits_sql,
    cpi,
    cpi_sql,
    deflated,
    downloads,
    downloads_sql,
    recalls,
    recalls_sql,
    reports,
    reports_sql,
    retail,
    retail_sql,
    seasonal,
)
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import SCALES, duck_for, tables_dir


def _bronze_retail(spark, d):
    return retail.retail_bronze(retail.retail_lines(spark, d))


def _bronze_cpi(spark, d):
    return cpi.cpi_bronze(cpi.cpi_lines(spark, d))


def _bronze_recalls(spark, d):
    return recalls.bronze_from_tables(spark, d).select(*recalls.BRONZE_COLUMNS)


CASES = {
    "retail_bronze": (_bronze_retail, retail_sql.RETAIL_BRONZE_SQL),
    "retail_turnover": (retail.turnover_from_tables, retail_sql.RETAIL_TURNOVER_SQL),
    "retail_summary": (lambda s, d: retail.retail_summary(retail.turnover_from_tables(s, d)), retail_sql.RETAIL_SUMMARY_SQL),
    "retail_summary_calendar": (retail.retail_summary_calendar_job, retail_sql.RETAIL_SUMMARY_CALENDAR_SQL),
    "retail_quarterly_turnover": (retail.retail_quarterly_turnover_job, retail_sql.RETAIL_QUARTERLY_TURNOVER_SQL),
    "retail_annual_turnover": (retail.retail_annual_turnover_job, retail_sql.RETAIL_ANNUAL_TURNOVER_SQL),
    "retail_state_share": (retail.retail_state_share_job, retail_sql.RETAIL_STATE_SHARE_SQL),
    "retail_industry_mix": (retail.retail_industry_mix_job, retail_sql.RETAIL_INDUSTRY_MIX_SQL),
    "retail_growth_leaders": (retail.retail_growth_leaders_job, retail_sql.RETAIL_GROWTH_LEADERS_SQL),
    "retail_series_coverage": (retail.retail_series_coverage_job, retail_sql.RETAIL_SERIES_COVERAGE_SQL),
    "retail_late_lines": (retail.retail_late_lines_job, retail_sql.RETAIL_LATE_LINES_SQL),
    "retail_as_of": (retail.retail_as_of_job, retail_sql.RETAIL_AS_OF_SQL),
    "observation_revisions": (retail.observation_revisions_job, retail_sql.OBSERVATION_REVISIONS_SQL),
    "retail_obs_quarantine": (
        lambda s, d: retail.retail_quarantine(retail.retail_lines(s, d)).filter("size(reasons) > 0").select(*retail.QUARANTINE_COLUMNS),
        retail_sql.RETAIL_OBS_QUARANTINE_SQL,
    ),
    "retail_merged": (lambda s, d: retail.retail_merged(retail.retail_lines(s, d)), retail_sql.RETAIL_OBS_MERGE_SQL),
    "turnover_seasonal_adjustment": (seasonal.turnover_seasonal_adjustment_job, retail_sql.TURNOVER_SEASONAL_ADJUSTMENT_SQL),
    "seasonal_factors": (retail.seasonal_factors_job, retail_sql.SEASONAL_FACTORS_SQL),
    "real_food_retail_growth": (deflated.real_food_retail_growth_job, retail_sql.REAL_FOOD_RETAIL_GROWTH_SQL),
    "cpi_series_coverage": (cpi.cpi_series_coverage_job, cpi_sql.CPI_SERIES_COVERAGE_SQL),
    "recall_landing_lag": (recalls.recall_landing_lag_job, recalls_sql.RECALL_LANDING_LAG_SQL),
    "cpi_bronze": (_bronze_cpi, cpi_sql.CPI_BRONZE_SQL),
    "food_price_index": (cpi.index_from_tables, cpi_sql.FOOD_PRICE_INDEX_SQL),
    "food_inflation_yoy": (lambda s, d: cpi.food_inflation_yoy(cpi.index_from_tables(s, d)), cpi_sql.FOOD_INFLATION_YOY_SQL),
    "food_inflation_calendar": (cpi.food_inflation_calendar_job, cpi_sql.FOOD_INFLATION_CALENDAR_SQL),
    "cpi_quarter_change": (cpi.cpi_quarter_change_job, cpi_sql.CPI_QUARTER_CHANGE_SQL),
    "inflation_state_spread": (cpi.inflation_state_spread_job, cpi_sql.INFLATION_STATE_SPREAD_SQL),
    "food_vs_headline_inflation": (cpi.food_vs_headline_inflation_job, cpi_sql.FOOD_VS_HEADLINE_INFLATION_SQL),
    "cpi_observation_revisions": (cpi.cpi_observation_revisions_job, cpi_sql.CPI_OBSERVATION_REVISIONS_SQL),
    "cpi_obs_quarantine": (
        lambda s, d: cpi.cpi_quarantine(cpi.cpi_lines(s, d)).filter("size(reasons) > 0").select(*cpi.QUARANTINE_COLUMNS),
        cpi_sql.CPI_OBS_QUARANTINE_SQL,
    ),
    "cpi_merged": (lambda s, d: cpi.cpi_merged(cpi.cpi_lines(s, d)), cpi_sql.CPI_OBS_MERGE_SQL),
    "recall_bronze": (_bronze_recalls, recalls_sql.RECALL_BRONZE_SQL),
    "food_recalls": (lambda s, d: recalls.food_recalls(recalls.bronze_from_tables(s, d)), recalls_sql.FOOD_RECALLS_SQL),
    "recall_latest_notice": (recalls.recall_latest_notice_job, recalls_sql.RECALL_LATEST_NOTICE_SQL),
    "recalls_by_month": (recalls.recalls_by_month_job, recalls_sql.RECALLS_BY_MONTH_SQL),
    "recall_state_tags": (recalls.recall_state_tags_job, recalls_sql.RECALL_STATE_TAGS_SQL),
    "recalls_by_state_month": (recalls.recalls_by_state_month_job, recalls_sql.RECALLS_BY_STATE_MONTH_SQL),
    "recall_company_pace": (recalls.recall_company_pace_job, recalls_sql.RECALL_COMPANY_PACE_SQL),
    "recall_company_counts": (recalls.recall_company_counts_job, recalls_sql.RECALL_COMPANY_COUNTS_SQL),
    "recall_hazard_extract": (recalls.recall_hazard_extract_job, recalls_sql.RECALL_HAZARD_EXTRACT_SQL),
    "recall_title_split_audit": (recalls.recall_title_split_audit_job, recalls_sql.RECALL_TITLE_SPLIT_AUDIT_SQL),
    "recall_notice_changes": (recalls.recall_notice_changes_job, recalls_sql.RECALL_NOTICE_CHANGES_SQL),
    "recall_file_quarantine": (lambda s, d: recalls.recall_file_quarantine(recalls.recall_files(s, d)), recalls_sql.RECALL_FILE_QUARANTINE_SQL),
    "code_decode_audit": (audits.code_decode_audit_job, audits_sql.CODE_DECODE_AUDIT_SQL),
    "period_parse_audit": (audits.period_parse_audit_job, audits_sql.PERIOD_PARSE_AUDIT_SQL),
    "duplicate_observations": (audits.duplicate_observations_job, audits_sql.DUPLICATE_OBSERVATIONS_SQL),
    "report_bronze": (lambda s, d: reports.report_bronze(reports.report_files(s, d)), reports_sql.REPORT_BRONZE_SQL),
    "report_file_inventory": (reports.report_file_inventory_job, reports_sql.REPORT_FILE_INVENTORY_SQL),
    "landed_downloads": (
        lambda s, d: downloads.landed_downloads(downloads.download_outcomes(downloads.sources_table(s, d), downloads.responses_table(s, d))).drop("content"),
        downloads_sql.COLLECT_DOCUMENTS_SQL,
    ),
    "download_failures_by_host": (downloads.download_failures_by_host_job, downloads_sql.DOWNLOAD_FAILURES_BY_HOST_SQL),
    "document_sources_validation": (downloads.document_sources_validation_job, downloads_sql.DOCUMENT_SOURCES_VALIDATION_SQL),
}


_DUCKS = {}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle(spark, name, scale):
    job, sql = CASES[name]
    duck = _DUCKS.setdefault(scale, duck_for(scale))
    df = job(spark, tables_dir(scale))
    expected = rows_of_duck(duck, sql)
    assert_same_rows(rows_of_spark(df), expected, f"{name}@{scale}")
