"""The command-line runner writes a named job's result."""

from __future__ import annotations

import os
import tempfile

from ledgerlake.__main__ import _job_names, main
from tests.conftest import data_dir


def test_cli_runs_a_named_job_into_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    assert "customer_360" in _job_names() and "lakehouse_refresh" in _job_names()
    assert main(["loans_by_customer", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
