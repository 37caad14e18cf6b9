"""Approximate queries against exact brute-force answers on the test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from larder.functions.numbers import to_measure
from larder.functions.periods import is_valid_month
from larder.plans import recalls, retail
from tests.conftest import tables_dir


def test_active_series_within_five_percent(spark):
    lines = retail.retail_lines(spark, tables_dir("sf0.1"))
    approx = {r.TIME_PERIOD: (r.series, r.lines) for r in retail.active_series_approx(lines).collect()}
    usable = lines.filter(is_valid_month(F.col("TIME_PERIOD")) & to_measure(F.col("OBS_VALUE")).isNotNull())
    exact = usable.groupBy("TIME_PERIOD").agg(
        F.count_distinct(F.struct(*retail.SERIES_KEY)).alias("s"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        series, n = approx[r.TIME_PERIOD]
        assert n == r.n
        assert abs(series - r.s) <= 0.05 * r.s


def test_quantiles_are_input_values_near_exact_rank(spark):
    merged = retail.retail_merged(retail.retail_lines(spark, tables_dir("sf0.1")))
    got = {r.INDUSTRY: r for r in retail.turnover_quantiles_approx(merged).collect()}
    values = merged.select("INDUSTRY", to_measure(F.col("OBS_VALUE")).alias("v")).filter("v IS NOT NULL")
    by_industry = {}
    for r in values.collect():
        by_industry.setdefault(r.INDUSTRY, []).append(r.v)
    assert set(got) == set(by_industry)
    for industry, vals in by_industry.items():
        vals.sort()
        n = len(vals)
        row = got[industry]
        assert row.n == n
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_distinct_companies_within_five_percent(spark):
    recalls_df = recalls.food_recalls(recalls.bronze_from_tables(spark, tables_dir("sf0.1")))
    got = {r.year: (r.notices, r.companies) for r in recalls.recall_company_distinct_approx(recalls_df).collect()}
    rows = recalls_df.filter("recall_date IS NOT NULL AND company IS NOT NULL AND company <> ''")
    exact = rows.groupBy(F.year("recall_date").alias("y")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("company").alias("c"))
    for r in exact.collect():
        notices, companies = got[r.y]
        assert notices == r.n and abs(companies - r.c) <= 0.05 * r.c
