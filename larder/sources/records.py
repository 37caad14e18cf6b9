"""Landed JSON records: one pretty-printed JSON object per file.

The same parsing serves a folder read by Spark's file source and a table
of file rows (path, modificationTime, length, content): files whose name
starts with '_' (manifests) are skipped, only '.json' names are read, a file
that is not one valid JSON object yields nothing, and records without a url
are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import basename

RECORD_FIELDS = ["url", "title", "full_text", "publication_date", "error"]
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_FIELDS])
_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])


def is_record_name(path: Column) -> Column:
    """A landed record file: name ends with '.json' (case-sensitive) and does
    not start with '_'."""
    name = basename(path)
    return ~name.startswith("_") & name.endswith(".json")


def parse_record(content: Column) -> Column:
    """The record struct of a file's text; null unless the text is exactly
    one valid JSON object."""
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
        # Standard JSON only: no single-quoted strings, no NaN literals.
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    # As the only element of an array, a second value or text after the object is an error.
    elements = F.from_json(F.concat(F.lit("["), content, F.lit("]")), T.ArrayType(_PARSE_SCHEMA), options)
    parsed = F.when(F.size(elements) == 1, elements[0])
    trimmed = F.regexp_replace(content, r"^\s+|\s+\z", "")
    whole_object = trimmed.startswith("{") & trimmed.endswith("}")
    return F.when(
        parsed.isNotNull() & parsed[_CORRUPT].isNull() & F.coalesce(whole_object, F.lit(False)),
        F.struct(*[parsed[c].alias(c) for c in RECORD_FIELDS]),
    )


def records_from_files(files: DataFrame, path: str = "path", content: str = "content", modified: str = "modificationTime") -> DataFrame:
    """Bronze records from file rows, with ``landed_at`` (the file's
    modification time) kept for downstream de-duplication."""
    readable = files.filter(is_record_name(F.col(path)))
    parsed = readable.select(parse_record(F.col(content)).alias("r"), F.col(path).alias("source_file"), F.col(modified).alias("landed_at"))
    return parsed.filter(F.col("r.url").isNotNull()).select(
        *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS], "source_file", "landed_at"
    )


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder as file rows (path, modificationTime, length,
    content), one row per '.json' file; Spark skips '_'-prefixed files."""
    df = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modificationTime"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )
