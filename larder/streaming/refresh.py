"""Refreshing the stored retail summary after a release lands, recomputing
only the series the new lines touch.

The store keeps the bronze current lines and the gold summary, both
partitioned by series (state and industry, as many as the standard request
has). New lines are folded into bronze per observation key (the newest line
wins, so folding is the same as rebuilding), and only the touched series are
recomputed and rewritten; the files of all others stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.codes import INDUSTRIES, STATES
from larder.functions.codes import decode
from larder.plans.observations import current_lines, slice_series
from larder.plans.retail import OBSERVATION_KEY, RETAIL_REQUEST, RETAIL_START, retail_summary, retail_turnover
from larder.session import path_exists


def _series(state: Column, industry: Column) -> Column:
    return F.concat_ws(" - ", state, industry)


class SummaryStore:
    """Bronze lines and the retail summary stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.bronze_path = f"{self.folder}/bronze"
        self.summary_path = f"{self.folder}/summary"
        self.runs = 0
        self.staging_root = f"{self.folder}/staging/{uuid.uuid4().hex}"

    def _with_series(self, df: DataFrame) -> DataFrame:
        return df.withColumn("series", _series(decode(F.col("REGION"), STATES), decode(F.col("INDUSTRY"), INDUSTRIES)))

    def _write(self, df: DataFrame, path: str, stage: str) -> None:
        staged = f"{self.staging_root}/{self.runs:04d}/{stage}"
        df.write.parquet(staged)
        # The in-place update: only the series present in ``df`` are replaced.
        (
            self.spark.read.parquet(staged).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("series").parquet(path)
        )

    def build(self, lines: DataFrame) -> DataFrame:
        """Full build from landed lines."""
        bronze = self._with_series(current_lines(slice_series(lines, RETAIL_REQUEST, RETAIL_START), OBSERVATION_KEY))
        self._write(bronze, self.bronze_path, "bronze")
        self._write_summary(self.spark.read.parquet(self.bronze_path))
        self.runs += 1
        return self.summary()

    def _write_summary(self, bronze: DataFrame) -> None:
        summary = retail_summary(retail_turnover(bronze.drop("series")))
        self._write(summary.withColumn("series", _series(F.col("state"), F.col("industry"))), self.summary_path, "summary")

    def apply(self, new_lines: DataFrame) -> DataFrame:
        """Fold newly landed lines in and rewrite only the touched series."""
        incoming = self._with_series(slice_series(new_lines, RETAIL_REQUEST, RETAIL_START))
        staged = f"{self.staging_root}/{self.runs:04d}/incoming"
        incoming.write.parquet(staged)
        incoming = self.spark.read.parquet(staged)
        # At most the series of the request, 48 names: safe to broadcast; the semi-join on the
        # partition column prunes untouched series when reading.
        touched = F.broadcast(incoming.select("series").distinct())
        stored = self.spark.read.parquet(self.bronze_path).join(touched, "series", "left_semi")
        folded = current_lines(stored.unionByName(incoming), OBSERVATION_KEY)
        self._write(folded, self.bronze_path, "bronze")
        self._write_summary(self.spark.read.parquet(self.bronze_path).join(touched, "series", "left_semi"))
        self.runs += 1
        return self.summary()

    def summary(self) -> DataFrame:
        """The stored summary; empty before the first build."""
        if not path_exists(self.spark, self.summary_path):
            schema = ("state string, industry string, month date, turnover_millions double, year int, quarter int, "
                      "turnover_3m_avg double, turnover_12m_avg double, yoy_growth_pct double")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.summary_path).drop("series")
