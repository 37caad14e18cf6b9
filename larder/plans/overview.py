"""One dashboard table across the feeds: turnover, prices and recalls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.codes import STATE_ABBREVIATIONS
from larder.functions.codes import decode
from larder.functions.periods import is_valid_quarter, quarter_text
from larder.plans.cpi import FOOD, food_inflation_calendar, index_from_tables
from larder.plans.deflated import FOOD_RETAILING
from larder.plans.recalls import latest_recalls_from_tables, recall_state_tags
from larder.plans.retail import retail_quarterly_turnover, turnover_from_tables

MEASURES = {"food_turnover": "double", "food_cpi": "double", "food_yoy_pct": "double", "notice": "bigint"}


def state_quarter_overview(quarterly: DataFrame, inflation: DataFrame, tags: DataFrame) -> DataFrame:
    """Food turnover of complete quarters, food prices with their change over
    a year, and the number of recall notices, per state and quarter that any of
    them has. The three are stacked and grouped once, which needs no joins."""

    def part(df: DataFrame, state, quarter, **measures) -> DataFrame:
        values = [measures.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in MEASURES.items()]
        return df.select(state.alias("state"), quarter.alias("quarter"), *values)

    state, quarter = F.col("state"), F.col("quarter")
    turnover = part(
        quarterly.filter((F.col("industry") == FOOD_RETAILING) & F.col("complete")),
        state, quarter_text(F.col("year"), quarter), food_turnover=F.col("total_millions"),
    )
    prices = part(
        inflation.filter((F.col("index_category") == FOOD) & is_valid_quarter(quarter)),
        state, quarter, food_cpi=F.col("cpi_index"), food_yoy_pct=F.col("yoy_pct"),
    )
    day = F.col("recall_date")
    notices = part(
        tags.filter(day.isNotNull()),
        decode(state, dict(STATE_ABBREVIATIONS)), quarter_text(F.year(day), F.quarter(day)), notice=F.lit(1),
    )
    return reduce(DataFrame.unionByName, [turnover, prices, notices]).groupBy("state", "quarter").agg(
        *[F.max(name).alias(name) for name in ("food_turnover", "food_cpi", "food_yoy_pct")],
        F.count("notice").alias("recalls"),
    )


def state_quarter_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_quarter_overview(
        retail_quarterly_turnover(turnover_from_tables(spark, tables_dir)),
        food_inflation_calendar(index_from_tables(spark, tables_dir)),
        recall_state_tags(latest_recalls_from_tables(spark, tables_dir)),
    )
