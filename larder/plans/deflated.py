"""Real (price-deflated) food retail growth: quarterly food retail turnover
divided by the state's food price index, and its change over a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numbers import pct_change
from larder.functions.periods import quarter_number, quarter_text
from larder.plans.cpi import FOOD, index_from_tables
from larder.plans.retail import retail_quarterly_turnover, turnover_from_tables

FOOD_RETAILING = "Food retailing"


def real_food_retail_growth(quarterly: DataFrame, index: DataFrame) -> DataFrame:
    """Per state and quarter with complete food retail turnover and exactly
    one positive food CPI value: turnover at constant prices and its change
    against the same state four quarters earlier."""
    retail_q = quarterly.filter((F.col("industry") == FOOD_RETAILING) & F.col("complete")).select(
        "state", quarter_text(F.col("year"), F.col("quarter")).alias("quarter"), "total_millions"
    )
    cpi_q = (
        index.filter(F.col("index_category") == FOOD)
        .groupBy("state", "quarter")
        .agg(F.count(F.lit(1)).alias("n"), F.max("cpi_index").alias("cpi_index"))
        .filter((F.col("n") == 1) & (F.col("cpi_index") > 0))
        .drop("n")
    )
    joined = retail_q.join(cpi_q, ["state", "quarter"]).withColumn(
        "real_total", F.col("total_millions") / F.col("cpi_index") * 100
    )
    w = Window.partitionBy("state").orderBy(quarter_number(F.col("quarter"))).rangeBetween(-4, -4)
    prior = F.max("real_total").over(w)
    return joined.select(
        "state", "quarter", "total_millions", "cpi_index", "real_total",
        pct_change(F.col("real_total"), prior).alias("real_yoy_pct"),
    )


def real_food_retail_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarterly = retail_quarterly_turnover(turnover_from_tables(spark, tables_dir))
    return real_food_retail_growth(quarterly, index_from_tables(spark, tables_dir))
