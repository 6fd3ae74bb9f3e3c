"""Jobs that write tables side by side over one lakehouse root."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlake import jobs
from ledgerlake.sources.storage import stored_schema
from tests.conftest import data_dir


def test_writing_jobs_run_side_by_side(spark):
    source = data_dir("sf0.001")
    with ThreadPoolExecutor(4) as pool:
        runs = [pool.submit(lambda j=j: j(spark, source).collect())
                for j in (jobs.lakehouse_refresh, jobs.register_silver_accounts) * 2]
        refreshed, registered, *again = [sorted(r.result()) for r in runs]
    assert [refreshed, registered] == again and len(refreshed) == 7 and registered


def test_unreadable_stored_files_are_no_missing_table(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_bytes(b"deliberately damaged for this test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        stored_schema(spark, str(tmp_path))
