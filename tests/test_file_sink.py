"""Files of a run appear together, and stopped runs are finished or leave nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.sources import file_sink
from larder.sources.landing import write_files


def _files(folder):
    return {p.name: p.read_text() for p in folder.iterdir()} if folder.exists() else {}


def _rows(spark, texts):
    return spark.createDataFrame(list(texts.items()), "name string, text string").repartition(3)


def test_files_replace_earlier_ones_and_staging_is_left_clean(spark, tmp_path):
    landing = tmp_path / "landing"
    write_files(_rows(spark, {"a": "1", "b.gz": "2", "c": None}), str(landing), "name", "text")
    write_files(_rows(spark, {"a": "3", "é d": "4"}), f"file:{landing}/", "name", "text")
    write_files(_rows(spark, {"a": "5"}).limit(0), str(landing), "name", "text")
    assert _files(landing) == {"a": "3", "b.gz": "2", "c": "", "é d": "4"}
    assert list((tmp_path / "landing_staging").iterdir()) == []


def test_a_run_that_fails_while_writing_lands_nothing(spark, tmp_path):
    landing = tmp_path / "landing"
    write_files(_rows(spark, {"a": "old"}), str(landing), "name", "text")
    bad = _rows(spark, {"a": "new", "b": "new", "c": "new"}).withColumn(
        "text", F.when(F.col("name") == "c", F.raise_error(F.lit("lost"))).otherwise(F.col("text"))
    )
    with pytest.raises(PySparkException):
        write_files(bad, str(landing), "name", "text")
    assert file_sink.finish_landings(spark, str(landing)) == 0
    assert _files(landing) == {"a": "old"}


def test_a_run_stopped_while_files_move_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    whole = file_sink._place

    def stopped(spark, run, target):
        # The run ends after one of its files was moved.
        store, root = file_sink.open_store(run)
        moved = next(f for f in store.get_file_info(file_sink.fs.FileSelector(root, recursive=True)) if f.base_name == "b")
        store.create_dir(target)
        store.move(moved.path, f"{target}/b")
        raise KeyboardInterrupt

    monkeypatch.setattr(file_sink, "_place", stopped)
    with pytest.raises(KeyboardInterrupt):
        write_files(_rows(spark, {"a": "1", "b": "1", "c": "1"}), str(landing), "name", "text")
    assert _files(landing) == {"b": "1"}
    monkeypatch.setattr(file_sink, "_place", whole)
    write_files(_rows(spark, {"c": "2"}), str(landing), "name", "text")
    assert _files(landing) == {"a": "1", "b": "1", "c": "2"}
    assert file_sink.finish_landings(spark, str(landing)) == 0


def test_files_of_tasks_that_did_not_succeed_are_left_out(spark, tmp_path):
    run = tmp_path / "landing_staging" / "run-1"
    writer = file_sink.StagedFiles(str(run))
    lost, kept = writer.write(iter([("a", b"lost"), ("b", b"lost")])), writer.write(iter([("a", b"kept")]))
    assert lost.folder != kept.folder
    writer.commit([kept, None, writer.write(iter([]))])
    assert file_sink.finish_landings(spark, str(tmp_path / "landing")) == 1
    assert _files(tmp_path / "landing") == {"a": "kept"}


def test_a_task_spreads_its_files_over_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_sink, "FOLDER_FILES", 2)
    run = tmp_path / "landing_staging" / "run-1"
    writer = file_sink.StagedFiles(str(run))
    staged = writer.write(iter([(name, name.encode()) for name in "abcde"]))
    assert sorted(len(list(part.iterdir())) for part in (run / staged.folder).iterdir()) == [1, 2, 2]
    writer.commit([staged])
    assert file_sink.finish_landings(spark, str(tmp_path / "landing")) == 1
    assert _files(tmp_path / "landing") == {name: name for name in "abcde"}
