"""Spreading rows before costly per-row Python work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_python(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input comes in
    fewer partitions than there are cores (a few large files, one row group),
    so HTML and PDF parsing use every core. Inputs that already arrive in
    enough partitions, as a large landing folder does, are left as they are:
    no shuffle is added at scale. For rows as they are read, before any shuffle:
    counting the partitions of such input only plans it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
