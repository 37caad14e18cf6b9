"""Forecasts of monthly turnover from each series' trend and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.periods import month_number
from larder.plans.retail import SERIES, turnover_from_tables

MIN_MONTHS = 24


def retail_turnover_forecast(turnover: DataFrame) -> DataFrame:
    """The next twelve months of every series with values in at least
    ``MIN_MONTHS`` months and in each calendar month.

    The model is a level per calendar month plus a common slope, fitted by
    least squares. Its solution is closed: the slope is the pooled covariance
    of time and value within calendar months over the pooled variance of time,
    so two small aggregations fit all series at once."""
    value, t = F.col("turnover_millions"), F.col("t")
    known = turnover.dropna(subset=["state", "industry", "month", "turnover_millions"]).withColumn("t", month_number(F.col("month")))
    levels = known.groupBy(*SERIES, F.pmod(t, F.lit(12)).alias("season")).agg(
        F.count(value).alias("n"), F.count_distinct(t).alias("months"), F.max(t).alias("last"),
        F.avg(t).alias("mean_t"), F.avg(value).alias("mean"),
        F.covar_pop(t, value).alias("covariance"), F.var_pop(t).alias("variance"),
    )
    fits = levels.groupBy(*SERIES).agg(
        F.sum("months").alias("months"), F.count("season").alias("seasons"), F.max("last").alias("last"),
        F.try_divide(F.sum(F.col("n") * F.col("covariance")), F.sum(F.col("n") * F.col("variance"))).alias("slope"),
        F.collect_list(F.struct("season", "mean_t", "mean")).alias("levels"),  # at most twelve
    ).filter((F.col("months") >= MIN_MONTHS) & (F.col("seasons") == 12))
    following = F.col("last") + 1
    ahead = fits.select(*SERIES, "slope", "last", F.inline("levels")).withColumn(
        "t", following + F.pmod(F.col("season") - following, F.lit(12))
    )
    return ahead.select(
        *SERIES,
        F.make_date(F.floor(t / 12).cast("int"), F.col("season").cast("int") + 1, F.lit(1)).alias("month"),
        (F.col("mean") + F.col("slope") * (t - F.col("mean_t"))).alias("forecast_millions"),
    )


def retail_turnover_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_turnover_forecast(turnover_from_tables(spark, tables_dir))
