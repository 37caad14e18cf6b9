"""Line-level work shared by the monthly retail and quarterly CPI feeds:
slicing the requested series, keeping the current line per observation,
tracing restatements, and separating unusable lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import exact, to_measure
from larder.operators.latest import latest_per_key


def slice_series(df: DataFrame, request: dict[str, list[str]], start_period: str, period: str = "TIME_PERIOD") -> DataFrame:
    """Keep lines whose dimension codes are among the requested ones (exact
    text, so null or space-padded codes are out) from ``start_period`` on,
    compared as text. The filter is pushed to the scan."""
    cond = F.col(period) >= F.lit(start_period)
    for dim, codes in request.items():
        cond = cond & F.col(dim).isin([str(c) for c in codes])
    return df.filter(cond)


def current_lines(df: DataFrame, keys: list[str]) -> DataFrame:
    """The current line per observation key: latest ``landed_at``, then the
    greatest ``OBS_VALUE`` text (null lowest), then the greatest ``source_file``.
    Exact repeats collapse."""
    return latest_per_key(df, keys, ["landed_at", "OBS_VALUE", *[c for c in ("source_file",) if c in df.columns]])


def restatements(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Observations carrying two or more distinct value texts (null counts as
    a value): first and latest value with their landing times, the number of
    versions and the numeric change.

    The earliest line wins ``first`` and the latest wins ``last``; ties on
    ``landed_at`` go to the greatest value text, null lowest. Both are plain
    ``max`` aggregates over structs (the earliest line is the greatest
    negated timestamp), so Spark combines them before the shuffle."""
    value = F.col("OBS_VALUE")
    first = F.max(F.struct((-F.unix_micros("landed_at")).alias("k"), value.alias("v"), F.col("landed_at").alias("t")))
    last = F.max(F.struct(F.col("landed_at").alias("t"), value.alias("v")))
    versions = F.count_distinct(F.coalesce(value, F.lit("\u0000null")))
    out = (
        lines.filter(F.col("REGION").isNotNull() & F.col("TIME_PERIOD").isNotNull())
        .groupBy(*keys)
        .agg(first.alias("f"), last.alias("l"), versions.alias("versions"))
        .filter(F.col("versions") >= 2)
    )
    return out.select(
        *keys,
        F.col("f.v").alias("first_value"),
        F.col("f.t").alias("first_landed"),
        F.col("l.v").alias("last_value"),
        F.col("l.t").alias("last_landed"),
        F.col("versions").cast("bigint"),
        numeric_change(F.col("f.v"), F.col("l.v")).alias("change"),
    )


def numeric_change(first: Column, last: Column) -> Column:
    """``last - first`` read as numbers, exactly; null unless both are finite."""
    a, b = to_measure(first), to_measure(last)
    return F.coalesce((exact(b) - exact(a)).cast("double"), b - a)


def with_reasons(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons``: the names of the checks that hold, in list order."""
    return df.withColumn(
        "reasons",
        F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()),
    )


def merged_values(lines: DataFrame, keys: list[str]) -> DataFrame:
    """The current-values table as a release-by-release merge leaves it,
    computed in one pass: lines with null REGION or TIME_PERIOD are not
    merged; one row per key from its current line; ``revisions`` counts the
    distinct value texts seen (null as one) minus one."""
    usable = lines.filter(F.col("REGION").isNotNull() & F.col("TIME_PERIOD").isNotNull())
    best = F.max(F.struct("landed_at", "OBS_VALUE", "OBS_STATUS")).alias("b")
    versions = F.count_distinct(F.coalesce(F.col("OBS_VALUE"), F.lit("\u0000null"))).alias("versions")
    out = usable.groupBy(*keys).agg(best, versions)
    return out.select(
        *keys,
        F.col("b.OBS_VALUE").alias("OBS_VALUE"),
        F.col("b.OBS_STATUS").alias("OBS_STATUS"),
        F.col("b.landed_at").alias("landed_at"),
        (F.col("versions") - 1).cast("bigint").alias("revisions"),
    )
