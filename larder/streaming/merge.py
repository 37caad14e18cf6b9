"""Release-by-release upsert of landed observation lines into a table of
current values, resumable after a stop.

Releases (source files) are applied in landing order. Each batch takes as many as
are merged already, so the table doubles and is rewritten a few times only, however
many releases there are.
Pending lines are written once, by batch, and each batch reads only its own
folder. The current-values table has a part for each year of the periods. A
batch writes new parts for the years it touches and publishes them as one new
version of the table, then records the applied releases in a progress table. A
stop at any point leaves the version before or after the batch. Applying a batch
twice gives the same table (the newest line wins and seen values form a set), so
a stop between the two steps is harmless: the batch is applied again on restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import path_exists
from larder.sources.versions import VersionedTable

NULL_VALUE = "\u0000null"
RELEASES_PER_BATCH = 50


class ReleaseMerge:
    """Current values per ``keys`` kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], carry: list[str] = ("OBS_STATUS",)):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.carry = list(carry)
        text = ", ".join(f"`{c}` string" for c in self.keys + ["OBS_VALUE"] + self.carry)
        self.table = VersionedTable(spark, f"{self.folder}/current", f"{text}, landed_at timestamp, seen array<string>")
        self.progress_path = f"{self.folder}/progress"

    # -- stored state -------------------------------------------------------
    def applied(self) -> DataFrame:
        """Releases already merged (``source_file``)."""
        if not path_exists(self.spark, self.progress_path):
            return self.spark.createDataFrame([], "source_file string")
        return self.spark.read.schema("source_file string").parquet(self.progress_path)

    def current(self) -> DataFrame:
        """The stored current values, with ``revisions``; empty until the first
        batch is applied."""
        return self.table.read().select(
            *self.keys, "OBS_VALUE", *self.carry, "landed_at",
            (F.size("seen") - 1).cast("bigint").alias("revisions"),
        )

    # -- merging ------------------------------------------------------------
    def _condense(self, lines: DataFrame) -> DataFrame:
        """Lines of a batch as merge rows: the newest line per key and the set
        of value texts seen (null as one value)."""
        usable = lines.filter(F.col("REGION").isNotNull() & F.col("TIME_PERIOD").isNotNull())
        return usable.groupBy(*self.keys).agg(
            F.max(F.struct("landed_at", "OBS_VALUE", *self.carry)).alias("best"),
            F.collect_set(F.coalesce(F.col("OBS_VALUE"), F.lit(NULL_VALUE))).alias("seen"),
        )

    def _apply(self, lines: DataFrame) -> None:
        # Periods that don't begin with a year share one part.
        year = F.when(F.col("TIME_PERIOD").rlike("^[0-9]{4}"), F.substring("TIME_PERIOD", 1, 4)).otherwise(F.lit("other"))
        years = [row[0] for row in lines.filter("TIME_PERIOD IS NOT NULL").select(year).distinct().collect()]
        rows = self.table.read(parts=years).select(*self.keys, F.struct("landed_at", "OBS_VALUE", *self.carry).alias("best"), "seen")
        merged = rows.unionByName(self._condense(lines)).groupBy(*self.keys).agg(
            F.max("best").alias("best"), F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen")
        ).select(*self.keys, "best.OBS_VALUE", *[f"best.{c}" for c in self.carry], "best.landed_at", "seen")
        self.table.publish(self.table.write(merged, year))

    def run(self, lines: DataFrame, releases_per_batch: int = RELEASES_PER_BATCH, max_batches: int | None = None) -> int:
        """Apply the releases not yet merged, oldest first, each batch as many as
        are merged already and at least ``releases_per_batch``; stop after
        ``max_batches`` batches when given. Returns the batches applied."""
        first = max(releases_per_batch, self.applied().distinct().count())
        oldest_first = Window.orderBy("first_landed", "source_file")  # one row per release
        pending = (
            lines.groupBy("source_file").agg(F.min("landed_at").alias("first_landed"))
            .join(self.applied(), "source_file", "left_anti")
            .withColumn("before", F.floor((F.row_number().over(oldest_first) - 1) / first))
            # Batches of 1, 2, 4 ... times the first: the number of binary digits tells which.
            .select("source_file", (F.length(F.bin(F.col("before") + 1)) - 1).alias("batch"))
        )
        if max_batches is not None:
            pending = pending.filter(F.col("batch") < max_batches)
        root = f"{self.folder}/staging/{uuid.uuid4().hex}"
        lines.join(pending, "source_file").write.partitionBy("batch").parquet(f"{root}/lines")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
        staged = self.spark.read.schema(f"{schema}, batch int").parquet(f"{root}/lines")
        last = staged.agg(F.max("batch")).first()[0]
        batches = 0 if last is None else last + 1
        for batch in range(batches):
            part = staged.filter(F.col("batch") == batch)
            self._apply(part)
            part.select("source_file").distinct().write.mode("append").parquet(self.progress_path)
        return batches
