"""Tables published as versions, and the jobs that rely on them."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.plans import retail
from larder.streaming.releases import TurnoverReleases
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import SCALES, tables_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_release_versions_equal_a_rebuild_for_every_month(spark, tmp_path, scale):
    lines = retail.retail_lines(spark, tables_dir(scale))
    releases = TurnoverReleases(spark, str(tmp_path / "r"))
    assert releases.publish(lines, releases=5) == 5
    releases.publish(lines)
    assert TurnoverReleases(spark, str(tmp_path / "r")).publish(lines) == 0

    # By hand: the value of each observation after each month.
    asked = retail.slice_series(lines, retail.RETAIL_REQUEST, retail.RETAIL_START)
    landed = defaultdict(list)
    for r in asked.select("INDUSTRY", "REGION", "TIME_PERIOD", "OBS_VALUE", F.date_format("landed_at", "yyyy-MM-01").alias("m"), "landed_at").collect():
        landed[r.m].append(r)
    clean = {r.v: r.x for r in asked.select(F.col("OBS_VALUE").alias("v"), retail.to_measure(F.col("OBS_VALUE")).alias("x")).distinct().collect()}
    now, expected = {}, []
    for month in sorted(landed):
        before = dict(now)
        for r in sorted(landed[month], key=lambda r: (r.landed_at, r.OBS_VALUE is not None, r.OBS_VALUE or "")):
            now[r.INDUSTRY, r.REGION, r.TIME_PERIOD] = clean[r.OBS_VALUE]
        revised = [k for k in before if before[k] != now[k]]
        sizes = [abs(before[k] - now[k]) for k in revised if before[k] is not None and now[k] is not None]
        expected.append((month, len(now), len(now) - len(before), len(revised), max(sizes, default=None)))
    found = [(str(r.version), r.observations, r.added, r.revised, r.largest_revision) for r in releases.changes().orderBy("version").collect()]
    assert_same_rows(found, expected, "changes")
    assert_same_rows(rows_of_spark(releases.read()), rows_of_spark(retail.retail_turnover(retail.retail_bronze(lines))), "latest version")
    assert releases.read(version=1).count() == expected[0][1]
