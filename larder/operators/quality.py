"""Named data-quality rules: count rows passing and failing each rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rule_counts(df: DataFrame, rules: dict[str, str], dataset: str | None = None) -> DataFrame:
    """One row per rule with ``passed`` (predicate true) and ``failed``
    (false or null) counts, from a single aggregation; rows are kept."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.coalesce(F.expr(sql), F.lit(False))).alias(f"__r{i}") for i, sql in enumerate(rules.values())]
    counts = df.agg(*aggs)
    stacked = ", ".join(f"'{rule}', __r{i}" for i, rule in enumerate(rules))
    out = counts.selectExpr("__rows", f"stack({len(rules)}, {stacked}) as (rule, passed)")
    out = out.select(
        F.col("rule"),
        F.col("passed").cast("bigint").alias("passed"),
        (F.col("__rows") - F.col("passed")).cast("bigint").alias("failed"),
    )
    if dataset is not None:
        out = out.select(F.lit(dataset).alias("dataset"), "*")
    return out
