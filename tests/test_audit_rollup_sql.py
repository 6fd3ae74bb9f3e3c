"""Rollup, audit and training-data jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.plans import audits_sql, gold_sql, training_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    (jobs.loans_by_customer, gold_sql.LOANS_BY_CUSTOMER_SQL),
    (jobs.payment_owner, gold_sql.PAYMENT_OWNER_SQL),
    (jobs.payments_by_customer, gold_sql.PAYMENTS_BY_CUSTOMER_SQL),
    (jobs.payments_by_loan, gold_sql.PAYMENTS_BY_LOAN_SQL),
    (jobs.accounts_by_customer, gold_sql.ACCOUNTS_BY_CUSTOMER_SQL),
    (jobs.balance_by_customer, gold_sql.BALANCE_BY_CUSTOMER_SQL),
    (jobs.transactions_by_account, gold_sql.TRANSACTIONS_BY_ACCOUNT_SQL),
    (jobs.transactions_by_customer, gold_sql.TRANSACTIONS_BY_CUSTOMER_SQL),
    (jobs.date_parsing, audits_sql.DATE_PARSING_SQL),
    (jobs.interest_rate_parsing, audits_sql.INTEREST_RATE_PARSING_SQL),
    (jobs.row_fingerprints, audits_sql.ROW_FINGERPRINTS_SQL),
    (jobs.row_fingerprints_json, audits_sql.ROW_FINGERPRINTS_JSON_SQL),
    (jobs.bronze_reject_report, audits_sql.BRONZE_REJECT_REPORT_SQL),
    (jobs.orphan_payments, audits_sql.ORPHAN_PAYMENTS_SQL),
    (jobs.duplicate_loan_fanout, audits_sql.DUPLICATE_LOAN_FANOUT_SQL),
    (jobs.ml_clean_loans, training_sql.ML_CLEAN_LOANS_SQL),
    (jobs.ml_clean_payments, training_sql.ML_CLEAN_PAYMENTS_SQL),
    (jobs.payment_features, training_sql.PAYMENT_FEATURES_SQL),
    (jobs.ml_training_table, training_sql.ML_TRAINING_TABLE_SQL),
    (jobs.train_test_split, training_sql.TRAIN_TEST_SPLIT_SQL),
    (jobs.assemble_features, training_sql.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck_small, job, sql):
    actual = job(spark, data_dir("sf0.01")).collect()
    expected = duck_small.execute(sql).fetchall()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, duck_odd, job, sql):
    actual = job(spark, data_dir("odd")).collect()
    expected = duck_odd.execute(sql).fetchall()
    assert_same_rows(actual, expected)
