"""Silver and gold jobs agree with their reference SQL on the sf0.01 feeds and odd rows."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.plans import gold_sql, silver_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    (jobs.silver_customers, silver_sql.SILVER_CUSTOMERS_SQL),
    (jobs.silver_accounts, silver_sql.SILVER_ACCOUNTS_SQL),
    (jobs.silver_loans, silver_sql.SILVER_LOANS_SQL),
    (jobs.silver_loan_payments, silver_sql.SILVER_LOAN_PAYMENTS_SQL),
    (jobs.silver_transactions, silver_sql.SILVER_TRANSACTIONS_SQL),
    (jobs.silver_loans_content_dedup, silver_sql.SILVER_LOANS_CONTENT_DEDUP_SQL),
    (jobs.silver_transactions_content_dedup, silver_sql.SILVER_TRANSACTIONS_CONTENT_DEDUP_SQL),
    (jobs.silver_loans_latest, silver_sql.SILVER_LOANS_LATEST_SQL),
    (jobs.silver_payments_latest, silver_sql.SILVER_PAYMENTS_LATEST_SQL),
    (jobs.silver_customers_latest, silver_sql.SILVER_CUSTOMERS_LATEST_SQL),
    (jobs.silver_accounts_latest, silver_sql.SILVER_ACCOUNTS_LATEST_SQL),
    (jobs.customer_360, gold_sql.CUSTOMER_360_SQL),
    (jobs.customer_360_no_ingestion_time, gold_sql.CUSTOMER_360_NO_INGESTION_TIME_SQL),
    (jobs.customer_360_via_accounts, gold_sql.CUSTOMER_360_VIA_ACCOUNTS_SQL),
    (jobs.loan_risk_scoring, gold_sql.LOAN_RISK_SCORING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck_small, job, sql):
    actual = job(spark, data_dir("sf0.01")).collect()
    expected = duck_small.execute(sql).fetchall()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job,sql", CASES[:11], ids=[c[0].__name__ for c in CASES[:11]])
def test_odd_rows_match_sql(spark, duck_odd, job, sql):
    actual = job(spark, data_dir("odd"), publish=False).collect()
    expected = duck_odd.execute(sql).fetchall()
    assert_same_rows(actual, expected)
