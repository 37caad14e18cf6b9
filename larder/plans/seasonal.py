"""Seasonal adjustment of monthly turnover by the ratio to a moving average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numbers import to_measure
from larder.functions.periods import is_valid_month, month_number, parse_month
from larder.plans.retail import retail_lines, retail_merged

SERIES = ["INDUSTRY", "REGION"]


def turnover_seasonal_adjustment(merged: DataFrame) -> DataFrame:
    """Original current-price turnover of every industry and region with its
    seasonal factor and adjusted value.

    The trend of a month is the mean of the 13 months around it, the first and
    last of them counting half; it needs all of them. A calendar month's factor
    is its mean ratio to the trend, scaled so that the twelve average 1. Series
    that lack a factor are left out, and missing months are never filled."""
    value, period = to_measure(F.col("OBS_VALUE")), F.col("TIME_PERIOD")
    wanted = (F.col("MEASURE") == "M1") & (F.col("TSEST") == "10") & (F.col("FREQ") == "M") & is_valid_month(period) & (value > 0)
    month = parse_month(period)
    rows = merged.filter(wanted).select(*SERIES, month.alias("month"), F.month(month).alias("season"), value.alias("x"))
    # A series has at most one row a month, so its windows are bounded by the calendar.
    series = Window.partitionBy(*SERIES).orderBy(month_number(F.col("month")))
    outer, inner = series.rangeBetween(-6, 6), series.rangeBetween(-5, 5)
    trend = F.when(F.count("x").over(outer) == 13, (F.sum("x").over(outer) + F.sum("x").over(inner)) / 24)
    # All values of a series' calendar month, and from them all of the series.
    ratios = rows.withColumn("ratio", F.col("x") / trend)
    raw = ratios.groupBy(*SERIES, "season").agg(F.avg("ratio").alias("raw")).filter("raw IS NOT NULL")
    whole = Window.partitionBy(*SERIES)
    factors = raw.select(
        *SERIES, "season", (F.col("raw") / F.avg("raw").over(whole)).alias("seasonal_factor"), F.count("*").over(whole).alias("seasons")
    ).filter("seasons = 12")
    return rows.join(factors, [*SERIES, "season"]).select(
        *SERIES, "month", F.col("x").alias("turnover_millions"), "seasonal_factor", (F.col("x") / F.col("seasonal_factor")).alias("adjusted_millions")
    )


def turnover_seasonal_adjustment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover_seasonal_adjustment(retail_merged(retail_lines(spark, tables_dir)))
