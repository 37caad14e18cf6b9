"""Landing folders: one file per row, names that every store takes, and run
manifests. Folders are paths or addresses (``hdfs://``, ``s3a://`` ...)."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.file_sink import land_files

BAD_NAMES = ("", ".", "..")
#: Bytes of a file name that every store takes.
NAME_BYTES = 255


def is_safe_name(name: Column) -> Column:
    """A file name that stays inside its folder."""
    return name.isNotNull() & ~name.isin(*BAD_NAMES) & ~name.contains("/") & ~name.contains("\u0000")


def stored_name(name: Column) -> Column:
    """The name under which a file is stored: its own, or for one of more than
    ``NAME_BYTES`` bytes its beginning, a hash of the whole name and its ending, so
    that different names stay different."""
    ending = F.regexp_extract(name, r"\.[A-Za-z0-9]{1,10}\z", 0)
    short = F.concat(F.substring(name, 1, 40), F.lit("~"), F.substring(F.sha2(name.cast("binary"), 256), 1, 32), ending)
    return F.when(F.octet_length(name) <= NAME_BYTES, name).otherwise(short)


def literal_path(path: str) -> str:
    """A file's path for Spark's readers, which take some characters for patterns."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def write_files(df: DataFrame, folder: str, name: str, payload: str) -> None:
    """Write each row's ``payload`` (text as UTF-8, or bytes; null is empty) to
    ``folder/<name>`` (see ``stored_name`` for very long names), replacing any file
    of that name. All files appear after the last was written, see ``file_sink``.
    Rows with unsafe names must be filtered out before (see ``is_safe_name``); names
    must be unique, as the last writer of a name wins."""
    land_files(df.select(stored_name(F.col(name)).alias("name"), F.col(payload).cast("binary").alias("payload")), folder)


def write_manifest(manifest: DataFrame, folder: str) -> str:
    """Store a run manifest as JSON in a new ``run-<time>-<id>`` folder below
    ``folder``, which sits beside (not inside) the landing folder so that
    scans of the landed files never see it. Earlier runs' manifests stay."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    path = f"{folder.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"
    manifest.repartition(1).write.json(path)
    return path


def manifest_folder(landing: str) -> str:
    """The manifest folder that belongs to a landing folder."""
    return landing.rstrip("/") + "_manifest"


def new_run_folder(root: str) -> str:
    """A fresh, not yet existing folder below ``root`` for one run's outputs,
    so writes never replace anything left by another run."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"
