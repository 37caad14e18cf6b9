"""Raw input tables kept as Parquet files named ``<table>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
