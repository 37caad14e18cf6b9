"""Named, commented tables with rule counts taken while writing.

A ``TableStore`` keeps tables as Parquet below one folder and registers them
in the session catalog under one database. Rule counts are collected with
``DataFrame.observe`` during the write, so checking costs no extra pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.session import work_dir


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


class TableStore:
    """Tables of one database, stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"larder_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{_quote(self.root)}'")
        self.rule_counts: list[tuple[str, str, int, int]] = []

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "TableStore":
        """A fresh store below the session's checkpoint folder."""
        return cls(spark, work_dir(spark, job))

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def save(
        self,
        df: DataFrame,
        table: str,
        comment: str,
        rules: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
        dataset: str | None = None,
    ) -> DataFrame:
        """Overwrite ``table`` with ``df``, attach ``comment`` and count each
        named rule (a SQL predicate) as passed or failed; a null predicate
        counts as failed and no row is dropped; counts are reported under
        ``dataset`` (the table name by default). Returns the stored table."""
        rules = rules or {}
        observation = None
        if rules:
            observation = Observation(f"{table}_{uuid.uuid4().hex[:8]}")
            df = df.observe(
                observation,
                F.count(F.lit(1)).alias("__rows"),
                *[F.count_if(F.coalesce(F.expr(sql), F.lit(False))).alias(rule) for rule, sql in rules.items()],
            )
        writer = df.write.mode("overwrite").format("parquet").option("path", self.location(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('comment' = '{_quote(comment)}')"
        )
        if observation is not None:
            metrics = observation.get
            rows = int(metrics["__rows"])
            for rule in rules:
                passed = int(metrics[rule])
                self.rule_counts.append((dataset or table, rule, passed, rows - passed))
        return self.load(table)

    def load(self, table: str) -> DataFrame:
        return self.spark.read.table(self.name(table))

    def comment(self, table: str) -> str | None:
        return self.spark.catalog.getTable(self.name(table)).description

    def quality_report(self) -> DataFrame:
        """Passed and failed counts of every rule checked by ``save`` so far."""
        return self.spark.createDataFrame(
            self.rule_counts, "dataset string, rule string, passed bigint, failed bigint"
        )
