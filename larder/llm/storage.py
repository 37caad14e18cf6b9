"""Intermediate tables and stable row keys.

A step whose result is used more than once is written as Parquet below the
session's shared checkpoint folder and read back. A lost executor then costs a
re-read, and numbers given to rows never change between two uses.

What Spark shuffled for such a step is of no use once the step is stored, so
those files are removed at once. By default they stay until the driver happens to
collect garbage, and a job of many steps fills the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import settings, work_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Actions run with this remove the files they shuffled when they end.
REMOVE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df``, written once to the shared folder and read from there."""
    path = f"{work_dir(df.sparkSession, job)}/table"
    with settings(df.sparkSession, REMOVE_SHUFFLES):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame | None) -> None:
    """Remove tables that ``stored`` returned and that nothing will read again."""
    for table in tables:
        if table is not None:
            jvm, conf = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc.hadoopConfiguration()
            path = jvm.org.apache.hadoop.fs.Path(table.stored_at)
            path.getFileSystem(conf).delete(path, True)


def _is_file_scan(df: DataFrame) -> bool:
    """Whether ``df`` is one scan of Parquet files with at most filters and
    projections on top, so that each of its rows is one row of a file."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias") and plan.children().size() == 1:
        plan = plan.children().apply(0)
    return plan.nodeName().startswith(("Relation", "LogicalRelation")) and "parquet" in plan.toString().lower()


def keyed_rows(docs: DataFrame, job: str) -> DataFrame:
    """The rows of ``docs`` as ``doc`` (a struct of all columns, so that no
    column name can clash) with ``key``, the file and position of the row.

    The key tells apart rows that are equal in every column and is the same in
    every later read. Input that isn't a plain file scan is stored first."""
    if not _is_file_scan(docs):
        docs = stored(docs, job)
    place = docs.metadataColumn("_metadata")
    return docs.select(
        F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")).alias("key"),
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"),
    )


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case; null is empty.

    Pure ASCII text takes the fast built-in ``lower``, which then does the same."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
    )
