"""Landed binary files (reports): the folder scan and its filter rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import basename


def is_report_name(path: Column) -> Column:
    """A report the bronze scan takes: name ends with '.pdf' in lower case and
    does not start with '_'."""
    name = basename(path)
    return name.endswith(".pdf") & ~name.startswith("_")


def read_binary_files(spark: SparkSession, folder: str, glob: str = "*.pdf") -> DataFrame:
    """Whole files as rows (path, modificationTime, length, content); Spark
    applies the case-sensitive glob, skips '_' and '.' names and empty files."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(folder)
    )


def has_pdf_header(content: Column) -> Column:
    """Content begins with the bytes '%PDF-'."""
    return F.coalesce(F.hex(F.substring(content, 1, 5)) == F.lit(b"%PDF-".hex().upper()), F.lit(False))


def has_pdf_trailer(content: Column, tail: int = 1024) -> Column:
    """'%%EOF' occurs in the last ``tail`` bytes (compared byte for byte)."""
    return F.coalesce(F.substring(content, -tail, tail).cast("string").contains("%%EOF"), F.lit(False))
