"""Shared fixtures: one local Spark session and the raw test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR."""

from __future__ import annotations

import os

import duckdb
import pytest

from larder.session import build_session

TABLES = [
    "retail_obs", "cpi_obs", "listing_pages", "notice_pages", "recall_files",
    "report_files", "document_sources", "download_responses",
]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "larder-tests", {"spark.sql.shuffle.partitions": "8"})
    yield session


def duck_for(scale: str):
    """A DuckDB connection with the raw tables of one scale as views."""
    con = duckdb.connect()
    folder = tables_dir(scale)
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else [])
