"""A table that follows a landing folder, and the names of landed files."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import functions as F

from larder.sources.landing import stored_name, write_files
from larder.sources.stores import arrow_uri


def _land(folder, name, age=100, **record):
    path = folder / name
    path.write_text(json.dumps(record) if record else "{broken", encoding="utf-8")
    then = time.time() - age
    os.utime(path, (then, then))


def _titles(table):
    return {r.url: r.title for r in table.rows().collect()}


def test_long_names_are_cut_by_bytes_and_stay_apart(spark, tmp_path):
    names = ["é" * 200 + ".json", "é" * 199 + "e.json", "short é.json"]
    files = spark.createDataFrame([(n, f"text {i}") for i, n in enumerate(names)], "name string, text string")
    write_files(files, str(tmp_path / "out"), "name", "text")
    stored = {r.name: r.stored for r in files.select("name", stored_name(F.col("name")).alias("stored")).collect()}
    assert stored["short é.json"] == "short é.json"
    assert all(len(s.encode()) <= 255 and s.endswith(".json") for s in stored.values())
    assert {(tmp_path / "out" / stored[n]).read_text() for n in names} == {"text 0", "text 1", "text 2"}


def test_addresses_of_stores():
    assert arrow_uri("s3a://bucket/a/b") == "s3://bucket/a/b" == arrow_uri("s3n://bucket/a/b")
    assert arrow_uri("hdfs://host/a") == "hdfs://host/a" and arrow_uri("/a/b") == "/a/b"
