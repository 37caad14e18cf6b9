"""Clean turnover as it stood after each monthly release.

A release adds and revises some observations and leaves the others. Each version
of the table therefore adds one part, with the observations that landed in its
month; what an observation was at a version is its latest row up to then. All
versions stay readable, and publishing one costs no more than what it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numbers import exact
from larder.functions.periods import utc_wall_clock
from larder.plans.observations import slice_series
from larder.plans.retail import RETAIL_REQUEST, RETAIL_START, retail_lines, retail_turnover
from larder.session import work_dir
from larder.sources.versions import VersionedTable

OBSERVATION = ["INDUSTRY", "REGION", "TIME_PERIOD"]
TURNOVER = "state string, industry string, month date, turnover_millions double, year int, quarter int"


class TurnoverReleases:
    """The versions of clean turnover kept below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        keys = ", ".join(f"{key}: string" for key in OBSERVATION)
        self.table = VersionedTable(spark, folder, f"release date, observation struct<{keys}>, {TURNOVER}")

    def publish(self, lines: DataFrame, releases: int | None = None) -> int:
        """Publish a version for each calendar month (UTC) in which requested lines
        landed, from the month after the latest version on, oldest first and at
        most ``releases``. ``lines`` are all landed lines, or those since then.
        Returns the number of new versions."""
        release = F.trunc(F.to_date(utc_wall_clock(F.col("landed_at"))), "month")
        # Only what turnover is made of is shuffled.
        asked = slice_series(lines, RETAIL_REQUEST, RETAIL_START).withColumn("release", release)
        latest = self.table.label()
        if latest is not None:
            asked = asked.filter(F.col("release") > F.lit(latest).cast("date"))
        months = [str(row[0]) for row in asked.select("release").distinct().orderBy("release").collect()][:releases]  # one a month
        if not months:
            return 0
        asked = asked.filter(F.col("release") <= F.lit(months[-1]).cast("date"))
        keys = ["MEASURE", "TSEST", "FREQ", *OBSERVATION]
        current = asked.groupBy("release", *keys).agg(F.max(F.struct("landed_at", "OBS_VALUE"))["OBS_VALUE"].alias("OBS_VALUE"))
        clean = retail_turnover(current, keep=["release", F.struct(*OBSERVATION).alias("observation")])
        parts = self.table.write(clean, F.col("release"))
        for month in months:
            self.table.publish({month: parts[month]}, label=month)
        return len(months)

    def read(self, version: int | None = None) -> DataFrame:
        """Turnover as of a version, by default the latest."""
        columns = [column.split()[0] for column in TURNOVER.split(", ")]
        rows = self.table.read(version).groupBy("observation").agg(F.max(F.struct("release", *columns)).alias("latest"))
        return rows.select(*[f"latest.{column}" for column in columns])

    def changes(self) -> DataFrame:
        """What each version changed against the one before: ``version`` (its month),
        ``observations``, how many it has in all, ``added`` and ``revised`` ones, and the
        ``largest_revision`` between two numbers."""
        history = Window.partitionBy("observation").orderBy("release")
        value, before = F.col("turnover_millions"), F.col("before")
        rows = self.table.read().select(
            "release", "turnover_millions", F.lag("turnover_millions").over(history).alias("before"),
            (F.row_number().over(history) == 1).alias("is_new"),
        )
        revised = ~F.col("is_new") & ~value.eqNullSafe(before)
        difference = F.coalesce((exact(value) - exact(before)).cast("double"), value - before)
        per_release = rows.groupBy("release").agg(
            F.count_if("is_new").alias("added"), F.count_if(revised).alias("revised"),
            F.max(F.when(revised, F.abs(difference))).alias("largest_revision"),
        )
        so_far = Window.orderBy("release")  # one row per release
        return per_release.select(
            F.col("release").alias("version"), F.sum("added").over(so_far).alias("observations"), "added", "revised", "largest_revision"
        )


def turnover_release_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every release of the landed lines, stopping once after the first
    year of them, and report what each changed."""
    folder = work_dir(spark, "turnover_releases")
    TurnoverReleases(spark, folder).publish(retail_lines(spark, tables_dir), releases=12)
    releases = TurnoverReleases(spark, folder)
    releases.publish(retail_lines(spark, tables_dir))
    return releases.changes()
