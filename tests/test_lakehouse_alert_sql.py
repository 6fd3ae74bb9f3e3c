"""Lakehouse, alert and stream jobs agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from ledgerlake import jobs
from ledgerlake.plans import alerts_sql, lakehouse_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _root(scratch, name):
    return os.path.join(scratch, "sql-" + name)


CASES = [
    ("silver_accounts_standalone",
     lambda s, d, r: jobs.silver_accounts_standalone(s, d, root=r),
     lakehouse_sql.SILVER_ACCOUNTS_STANDALONE_SQL),
    ("register_silver_accounts",
     lambda s, d, r: jobs.register_silver_accounts(s, d, root=r),
     lakehouse_sql.REGISTER_SILVER_ACCOUNTS_SQL),
    ("lakehouse_refresh", lambda s, d, r: jobs.lakehouse_refresh(s, d, root=r),
     lakehouse_sql.LAKEHOUSE_REFRESH_SQL),
    ("tag_pii", lambda s, d, r: jobs.tag_pii(s, d, root=r), lakehouse_sql.TAG_PII_SQL),
    ("catalog_discovery", lambda s, d, r: jobs.catalog_discovery(s, d, root=r),
     lakehouse_sql.CATALOG_DISCOVERY_SQL),
    ("bronze_schema_check", lambda s, d, r: jobs.bronze_schema_check(s, d),
     lakehouse_sql.BRONZE_SCHEMA_CHECK_SQL),
    ("failed_payment_alerts", lambda s, d, r: jobs.failed_payment_alerts(s, d),
     alerts_sql.FAILED_PAYMENT_ALERTS_SQL),
    ("failed_payment_alerts_stream",
     lambda s, d, r: jobs.failed_payment_alerts_stream(s, d, root=r),
     alerts_sql.FAILED_PAYMENT_ALERTS_STREAM_SQL),
    ("alert_file_lines", lambda s, d, r: jobs.alert_file_lines(s, d, root=r),
     alerts_sql.ALERT_FILE_LINES_SQL),
    ("alert_digest_stream", lambda s, d, r: jobs.alert_digest_stream(s, d, root=r),
     alerts_sql.ALERT_DIGEST_SQL),
    ("alert_digest_batch", lambda s, d, r: jobs.alert_digest_batch(s, d),
     alerts_sql.ALERT_DIGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, scratch, duck_small, duck_odd, name, job, sql, folder):
    duck = duck_small if folder == "sf0.01" else duck_odd
    if name in ("register_silver_accounts", "catalog_discovery"):
        # Other tests register these tables over their own folders; start from none.
        for db in ("silver_db", "bronze_db"):
            for t in spark.catalog.listTables(db) if spark.catalog.databaseExists(db) else []:
                spark.sql(f"DROP TABLE IF EXISTS {db}.{t.name}")
    # One root per job: catalog registrations made by one run must point at the folder
    # the next run overwrites.
    actual = job(spark, data_dir(folder), _root(scratch, name)).collect()
    expected = duck.execute(sql).fetchall()
    assert_same_rows(actual, expected)
