"""Exact rounding of changes and means against Python's Decimal."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.functions.numbers import exact, pct_change, round2

CENT = Decimal("0.01")


def _value(rng):
    return round(rng.uniform(-2000, 2000), rng.choice([0, 1, 2]))


def test_pct_change_matches_decimal(spark):
    rng = random.Random(11)
    pairs = [(_value(rng), _value(rng)) for _ in range(3000)]
    # Exact ties at the third decimal: (cur - prev) / prev * 100 = k + 0.005.
    pairs += [(100.005, 100.0), (99.995, 100.0), (-100.005, -100.0), (1.00005, 1.0), (0.0, 0.0), (5.0, 0.0)]
    df = spark.createDataFrame(pairs, "cur double, prev double")
    got = [r.p for r in df.select(pct_change(F.col("cur"), F.col("prev")).alias("p")).collect()]
    for (cur, prev), p in zip(pairs, got):
        if prev == 0:
            assert p is None
            continue
        want = ((Decimal(repr(cur)) - Decimal(repr(prev))) / Decimal(repr(prev)) * 100).quantize(CENT, ROUND_HALF_UP)
        assert p == float(want), (cur, prev, p, want)


def test_trailing_mean_matches_decimal(spark):
    rng = random.Random(5)
    values = [round(rng.uniform(0, 500), 1) for _ in range(600)] + [1.0, 1.01, 1.005, 2.0, 2.01]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    w = Window.orderBy("i").rowsBetween(-2, 0)
    got = [r.m for r in df.select("i", round2(F.avg(exact(F.col("v"))).over(w)).alias("m")).orderBy("i").collect()]
    for i, m in enumerate(got):
        window = [Decimal(repr(v)) for v in values[max(0, i - 2):i + 1]]
        want = (sum(window) / len(window)).quantize(CENT, ROUND_HALF_UP)
        assert m == float(want), (i, m, want)
