"""Windows over ranges of a series equal windows over the whole series."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators.long_series import over_period_ranges, over_row_ranges
from larder.operators.windows import calendar_change, calendar_mean, period_change, rolling_mean


@pytest.fixture(scope="module")
def series(spark):
    """One series with most rows, a sparse one, a null one, and rows without a period."""
    dice = random.Random(3)
    rows = [("hot", p, float(dice.randint(1, 99))) for p in dice.sample(range(900), 600)]
    rows += [("thin", p, None if p % 4 else float(p)) for p in range(0, 900, 37)] + [(None, p, 2.0) for p in (1, 2, 50)]
    rows += [("hot", None, 5.0), ("thin", None, 7.0)]
    return spark.createDataFrame(rows, "name string, period long, value double")


def _largest_group(keys):
    return F.count("*").over(Window.partitionBy(*keys)).alias("group")


def _compare(found, whole, bound):
    assert found.agg(F.max("group")).first()[0] <= bound < whole.agg(F.max("group")).first()[0]
    got, expected = (sorted(map(tuple, d.drop("group").collect()), key=str) for d in (found, whole))
    assert got == expected


@pytest.mark.parametrize("width", [3, 50])
def test_row_windows(series, width):
    def add(df, keys):
        return df.select(
            "*", rolling_mean(F.col("value"), keys, [F.col("period")], 5).alias("mean"), period_change(F.col("value"), keys, [F.col("period")], 4).alias("change"), _largest_group(keys)
        )

    found = over_row_ranges(series, ["name"], [F.col("period")], F.floor(F.col("period") / width), 4, add)
    _compare(found, add(series, ["name"]), width + 4)


@pytest.mark.parametrize("width", [3, 50])
def test_calendar_windows(series, width):
    def add(df, keys):
        return df.select(
            "*", calendar_mean(F.col("value"), keys, F.col("period"), 12).alias("mean"), calendar_change(F.col("value"), keys, F.col("period"), 12).alias("change"), _largest_group(keys)
        )

    found = over_period_ranges(series, ["name"], F.col("period"), width, 12, add)
    _compare(found, add(series, ["name"]), width + 12)
