"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import pytest

from larder.__main__ import main, resolve_job
from larder.plans import retail
from tests.conftest import tables_dir


def test_resolve_job():
    assert resolve_job("retail.retail_summary_job") is retail.retail_summary_job
    with pytest.raises(SystemExit):
        resolve_job("retail.retail_summary")
    with pytest.raises(SystemExit):
        resolve_job("retail.no_such_job")


def test_run_writes_result(spark, tmp_path):
    out = str(tmp_path / "coverage")
    main(["run", "retail.retail_series_coverage_job", tables_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == retail.retail_series_coverage_job(spark, tables_dir("sf0.001")).count()
