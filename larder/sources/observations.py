"""Landed statistical observation lines (SDMX CSV extracts).

Every CSV column is read as text, so codes such as ``' 1'`` or values such
as ``'..'`` arrive exactly as landed; only ``landed_at`` is a timestamp.
"""

from __future__ import annotations

import csv
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources.landing import literal_path

RETAIL_COLUMNS = [
    "DATAFLOW", "MEASURE", "INDUSTRY", "TSEST", "REGION", "FREQ", "TIME_PERIOD", "OBS_VALUE",
    "UNIT_MEASURE", "UNIT_MULT", "OBS_STATUS", "OBS_COMMENT", "source_file", "landed_at",
]
CPI_COLUMNS = [
    "DATAFLOW", "MEASURE", "INDEX", "TSEST", "REGION", "FREQ", "TIME_PERIOD", "OBS_VALUE",
    "UNIT_MEASURE", "OBS_STATUS", "source_file", "landed_at",
]
TIMESTAMP_COLUMNS = ("landed_at",)
#: Every header names these; no line of values does.
HEADER_NAMES = ("TIME_PERIOD", "OBS_VALUE")
#: Columns that files may leave to the log of deliveries.
FILE_COLUMNS = ("source_file", "landed_at")


def as_text_lines(df: DataFrame) -> DataFrame:
    """Every column as text except ``landed_at``, which becomes a timestamp."""
    return df.select(
        *[
            (F.col(c).cast("timestamp") if c in TIMESTAMP_COLUMNS else F.col(c).cast("string")).alias(c)
            for c in df.columns
        ]
    )


def _formats(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files below ``path`` by their header line and by whether values span lines.
    Only the names and headers of files come to the driver."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value",
    )
    is_header = reduce(and_, (F.col("value").contains(name) for name in HEADER_NAMES))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    files = lines.groupBy("file").agg(
        F.min(F.when(is_header, F.struct("start", "line", "value")))["value"].alias("header"), F.max(quotes % 2 == 1).alias("spans")
    )
    found: dict[tuple[str, bool], list[str]] = {}
    for file in files.collect():
        if file.header is None:
            raise ValueError(f"no header: {file.file}")
        found.setdefault((file.header, file.spans), []).append(file.file)
    return found


def read_sdmx_csv(spark: SparkSession, path: str, columns: list[str], received: DataFrame | None = None) -> DataFrame:
    """Read landed SDMX CSV files, every column as text.

    Columns are found by the names in each file's own header, so their order
    may differ between files, and further columns are passed over unparsed. Files
    are split among tasks unless a value spans several lines. A column
    that a file lacks is null; ``source_file`` and ``landed_at`` are then the
    file's path and modification time, or what ``received``, a log of delivered
    files with the columns ``file`` (the path as in ``_metadata.file_path``),
    ``source_file`` and ``landed_at``, says of the file. A file without a header is an error."""
    wanted, scans = [c for c in columns if c not in FILE_COLUMNS], []
    for (header, spans), files in sorted(_formats(spark, path).items()):
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        fields = [T.StructField(f"c{i}", T.StringType()) for i in range(len(names))]
        rows = (
            spark.read.schema(T.StructType(fields)).option("header", True).option("multiLine", spans)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", '"')
            .csv([literal_path(unquote(file)) for file in files])
        )
        place = {name: f"c{i}" for i, name in reversed(list(enumerate(names)))}
        value = lambda name: F.col(place[name]) if name in place else F.lit(None).cast("string")
        scans.append(rows.select(
            *[value(name).alias(name) for name in wanted],
            *[F.struct(F.lit(name in place).alias("given"), value(name).alias("value")).alias(name) for name in FILE_COLUMNS],
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("written"),
        ))
    if not scans:
        return as_text_lines(spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns)))
    lines = reduce(DataFrame.unionByName, scans)
    sent = {"source_file": F.col("file"), "landed_at": F.col("written")}
    if received is not None:
        log = received.select("file", F.col("source_file").alias("sent_as"), F.col("landed_at").alias("sent_at"))
        lines = lines.join(log, "file", "left")
        sent = {"source_file": F.coalesce("sent_as", "file"), "landed_at": F.coalesce("sent_at", "written")}

    def of_file(name: str) -> Column:
        given = F.col(f"{name}.value")
        return F.when(F.col(f"{name}.given"), given.cast("timestamp") if name in TIMESTAMP_COLUMNS else given).otherwise(sent[name])

    return as_text_lines(lines.select(*[of_file(c).alias(c) if c in FILE_COLUMNS else F.col(c) for c in columns]))


def read_landed_lines(spark: SparkSession, path: str, fmt: str = "parquet", columns: list[str] | None = None) -> DataFrame:
    """Read landed observation lines stored as CSV or Parquet, as text."""
    if fmt == "csv":
        if columns is None:
            raise ValueError("CSV lines need their column names")
        return read_sdmx_csv(spark, path, columns)
    df = spark.read.format(fmt).load(path)
    if columns is not None:
        df = df.select(*columns)
    return as_text_lines(df)
