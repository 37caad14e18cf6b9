"""A sink that lands one file per row, with all files of a run at once.

Tasks write their files to a staging folder beside the landing folder. Only when
every task has succeeded does one commit file name the task folders that count;
files of failed or repeated tasks are left out. The files are then moved into
place by tasks of their own. A run that is killed before the commit leaves the
landing folder as it was; one that is killed while files are moved is finished by
``finish_landings``, as a file that has been moved already is simply not there.
Runs that land in the same folder must follow one another.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from larder.session import settings
from larder.sources.stores import open_store

COMMITTED, PLACED = "_committed", "_placed"
#: A task begins a new folder after so many files, so that no listing grows with the run.
FOLDER_FILES = 10_000
#: Rows are handed to Python in small batches, as a payload can be a whole page or report.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}


def staging_folder(landing: str) -> str:
    """Where runs keep their files until they are moved to ``landing``."""
    return landing.rstrip("/") + "_staging"


@dataclass
class Staged(WriterCommitMessage):
    """The folder of a task that succeeded, none if it had no rows, and how many
    folders of files are in it."""

    folder: str | None
    parts: int


class StagedFiles(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> Staged:
        store, root = open_store(self.path)
        folder, parts = uuid.uuid4().hex, 0
        for i, (name, payload) in enumerate(rows):
            if i % FOLDER_FILES == 0:
                part = f"{root}/{folder}/{parts}"
                store.create_dir(part, recursive=True)
                parts += 1
            with store.open_output_stream(f"{part}/{name}", compression=None) as out:
                out.write(payload or b"")
        return Staged(folder if parts else None, parts)

    def commit(self, messages: list[Staged | None]) -> None:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        draft = f"{root}/.{uuid.uuid4().hex}"
        with store.open_output_stream(draft, compression=None) as out:
            out.write(json.dumps(sorted(f"{m.folder}/{i}" for m in messages if m for i in range(m.parts))).encode())
        store.move(draft, f"{root}/{COMMITTED}")


class FileSink(DataSource):
    """Option ``path``: the staging folder of one run."""

    @classmethod
    def name(cls) -> str:
        return "landing_files"

    def schema(self) -> str:
        return "name string, payload binary"

    def writer(self, schema: StructType, overwrite: bool) -> StagedFiles:
        return StagedFiles(self.options["path"])


def _mover(run: str, landing: str) -> Callable[[Iterator], None]:
    """Moves the files of task folders into place; those already moved are skipped."""

    def move(rows: Iterator) -> None:
        store, target = open_store(landing)
        root = open_store(run)[1]
        for (folder,) in rows:
            for file in store.get_file_info(fs.FileSelector(f"{root}/{folder}", allow_not_found=True)):
                store.move(file.path, f"{target}/{file.base_name}")

    return move


def _place(spark: SparkSession, run: str, landing: str) -> None:
    store, root = open_store(run)
    store.create_dir(open_store(landing)[1], recursive=True)
    with store.open_input_stream(f"{root}/{COMMITTED}", compression=None) as file:
        folders = json.loads(file.read())
    if folders:
        spark.createDataFrame([(f,) for f in folders], "folder string").repartition(len(folders)).foreachPartition(_mover(run, landing))
    with store.open_output_stream(f"{root}/{PLACED}", compression=None):
        pass


def finish_landings(spark: SparkSession, landing: str) -> int:
    """Move into place what stopped runs had committed, oldest first. Returns how
    many runs that were. Their staging folders stay, marked as placed."""
    store, root = open_store(staging_folder(landing))
    marks = store.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=False))
    runs = [m.path for m in marks if m.type == fs.FileType.Directory]
    commits = [c for c in store.get_file_info([f"{r}/{COMMITTED}" for r in runs]) if c.type == fs.FileType.File]
    open_runs = [
        c.path.split("/")[-2] for c in sorted(commits, key=lambda c: c.mtime_ns or 0)
        if store.get_file_info(c.path.removesuffix(COMMITTED) + PLACED).type == fs.FileType.NotFound
    ]
    for name in open_runs:
        _place(spark, f"{staging_folder(landing)}/{name}", landing)
    return len(open_runs)


def land_files(files: DataFrame, landing: str) -> None:
    """Land ``files`` (``name``, ``payload`` as bytes) in ``landing``, replacing files
    of the same names, after finishing what earlier runs had committed."""
    spark = files.sparkSession
    finish_landings(spark, landing)
    name = f"run-{uuid.uuid4().hex}"
    run = f"{staging_folder(landing)}/{name}"
    spark.dataSource.register(FileSink)
    with settings(spark, SMALL_BATCHES):
        files.select("name", "payload").write.format("landing_files").mode("append").save(run)
    _place(spark, run, landing)
    store, root = open_store(run)
    store.delete_dir(root)
