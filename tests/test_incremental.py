"""Laws of the incremental jobs over the raw test tables: batch sizes and
restarts do not change a merge, a partial refresh equals a full rebuild, and
streamed ingestion equals the batch bronze step."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import functions as F

from larder.functions.periods import utc_instant
from larder.plans import recalls, reports, retail
from larder.streaming.merge import ReleaseMerge
from larder.streaming.refresh import SummaryStore
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import tables_dir


def test_merge_restart_and_batch_size_do_not_matter(spark, tmp_path):
    lines = retail.retail_lines(spark, tables_dir("odd"))
    keys = retail.OBSERVATION_KEY
    one = ReleaseMerge(spark, str(tmp_path / "a"), keys)
    one.run(lines, releases_per_batch=1000)
    stopped = ReleaseMerge(spark, str(tmp_path / "b"), keys)
    assert stopped.run(lines, releases_per_batch=7, max_batches=3) == 3
    resumed = ReleaseMerge(spark, str(tmp_path / "b"), keys)
    assert resumed.run(lines, releases_per_batch=50) > 0
    expected = rows_of_spark(retail.retail_merged(lines))
    assert_same_rows(rows_of_spark(one.current()), expected, "one batch")
    assert_same_rows(rows_of_spark(resumed.current()), expected, "stopped and resumed")


def test_partial_refresh_equals_full_rebuild(spark, tmp_path):
    lines = retail.retail_lines(spark, tables_dir("odd"))
    split = utc_instant("2020-01-01 00:00:00")
    store = SummaryStore(spark, str(tmp_path / "store"))
    store.build(lines.filter(F.col("landed_at") < split))
    before = {(r.state, r.industry): r for r in store.summary().groupBy("state", "industry").count().collect()}
    refreshed = store.apply(lines.filter(F.col("landed_at") >= split))
    full = retail.retail_summary(retail.retail_turnover(retail.retail_bronze(lines)))
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(full), "refresh")
    assert before


def test_refresh_leaves_files_of_other_series(spark, tmp_path):
    lines = retail.retail_lines(spark, tables_dir("sf0.01"))
    store = SummaryStore(spark, str(tmp_path / "store"))
    store.build(lines)
    series = spark.read.parquet(store.bronze_path).select("series", "REGION", "INDUSTRY").distinct().collect()
    one = min(series)
    assert len(series) > 1

    def files():
        return {p for folder in ("bronze", "summary") for p in (tmp_path / "store" / folder).rglob("*.parquet")}

    before = files()
    newer = lines.filter((F.col("REGION") == one.REGION) & (F.col("INDUSTRY") == one.INDUSTRY)).withColumn("landed_at", F.col("landed_at") + F.expr("interval 9 years"))
    store.apply(newer.withColumn("OBS_VALUE", F.lit("1")))
    changed = {unquote(p.parent.name) for p in before ^ files()}
    assert changed == {f"series={one.series}"}


def _land(files, folder):
    for r in files.collect():
        target = os.path.join(folder, r.path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        data = r.content.encode("utf-8") if isinstance(r.content, str) else bytes(r.content)
        with open(target, "wb") as fh:
            fh.write(data)
        os.utime(target, (r.modificationTime.timestamp(), r.modificationTime.timestamp()))


def _restore(df, column, landing):
    prefix = "file:" + landing
    return df.withColumn(column, F.concat(F.lit("/"), F.expr(f"substring(url_decode({column}), {len(prefix) + 2})")))


def test_folder_reads_equal_table_rows(spark, tmp_path):
    from larder.sources.binary import read_binary_files
    from larder.sources.records import read_record_files

    recall_rows = recalls.recall_files(spark, tables_dir("odd"))
    report_rows = reports.report_files(spark, tables_dir("odd"))
    landing = str(tmp_path / "landing")
    _land(recall_rows, landing)
    _land(report_rows, landing)
    from_folder = _restore(
        recalls.recall_bronze(read_record_files(spark, landing)).select(*recalls.BRONZE_COLUMNS), "source_file", landing
    )
    expected = recalls.recall_bronze(recall_rows).select(*recalls.BRONZE_COLUMNS)
    assert_same_rows(rows_of_spark(from_folder), rows_of_spark(expected), "records")
    reports_from_folder = reports.report_bronze(read_binary_files(spark, landing))
    reports_from_folder = reports_from_folder.withColumn(
        "path", F.concat(F.lit("/"), F.expr(f"substring(path, {len('file:' + landing) + 2})"))
    )
    assert_same_rows(rows_of_spark(reports_from_folder), rows_of_spark(reports.report_bronze(report_rows)), "reports")


def _many_files(folder, name, number):
    os.makedirs(folder)
    for i in range(number):
        with open(f"{folder}/{name.format(i)}", "w") as fh:
            fh.write(f'{{"url": "https://example.org/{i}", "title": "notice {i}"}}')


def test_merge_batches_grow_with_the_table(spark, tmp_path):
    rows = [("M", str(i), f"2020-{i + 1:02d}", "1", None, f"r{i}", i) for i in range(10)]
    lines = spark.createDataFrame(rows, "MEASURE string, REGION string, TIME_PERIOD string, OBS_VALUE string, OBS_STATUS string, source_file string, at long")
    lines = lines.withColumn("landed_at", F.timestamp_seconds("at")).drop("at")
    keys = ["MEASURE", "REGION", "TIME_PERIOD"]
    merge = ReleaseMerge(spark, str(tmp_path / "m"), keys)
    assert merge.run(lines, releases_per_batch=1, max_batches=2) == 2
    assert merge.applied().distinct().count() == 3
    assert ReleaseMerge(spark, merge.folder, keys).run(lines, releases_per_batch=1) == 2
    assert merge.current().count() == 10
