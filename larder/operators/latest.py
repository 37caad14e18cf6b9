"""Keeping the current line per key.

A plain aggregate (``max`` over a struct) does it, which Spark combines
map-side before the shuffle, so a key holding a large share of the lines never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (nulls lowest), the
    remaining columns breaking any tie, so identical lines collapse.
    Columns and their order are kept."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order + rest]).select(*df.columns)
