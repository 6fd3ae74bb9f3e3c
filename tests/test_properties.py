"""Properties over generated feed rows (made up for the test): deduplication is idempotent,
required columns are filled, gold tables keep their driving rows, and results do not depend
on partitioning. Plans contain no Python evaluation and no cartesian product."""

from __future__ import annotations

from inspect import signature

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions.lineage import DEFAULT_RUN_TS
from ledgerlake.operators.cleaning import clean_entity
from ledgerlake.plans import gold
from ledgerlake.specs import ACCOUNTS, FEED_SCHEMAS, LOANS
from tests.compare import assert_same_rows

text = st.one_of(st.none(), st.sampled_from(["A", "b", " c", "Suspended", "Active", "é|x", ""]))
dates = st.one_of(st.none(), st.sampled_from(["2024-01-05", "2024-02-30", "N/A", "2023-12-31",
                                              " 2024-01-05"]))
money = st.one_of(st.none(), st.sampled_from([0.0, -5.5, 12.25, 98765432.1, 1e-4]))
files = st.sampled_from(["f1.csv", "f2.csv"])

account_rows = st.lists(
    st.tuples(st.sampled_from(["ACC1", "ACC2", "CUST3", None]),
              st.sampled_from(["CUST1", "CUST3", None]), text, dates, text, money, files),
    max_size=40)
loan_rows = st.lists(
    st.tuples(st.sampled_from(["LN1", "LN2", None]), st.sampled_from(["CUST1", "CUST2"]), text,
              dates, dates, money, st.sampled_from(["5%", " 7 %", "abc", None, "1%2"]), text,
              files),
    max_size=30)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=account_rows)
def test_accounts_dedup_is_idempotent_and_partition_free(spark, rows):
    bronze = spark.createDataFrame(rows, FEED_SCHEMAS["deposit_accounts"])
    once = clean_entity(bronze, ACCOUNTS, DEFAULT_RUN_TS)
    out = once.collect()
    assert all(r.account_id and r.customer_id and r.open_date for r in out)
    assert len({(r.account_id, r.row_hash) for r in out}) == len(out)
    doubled = clean_entity(bronze.union(bronze).repartition(3), ACCOUNTS, DEFAULT_RUN_TS)
    assert_same_rows(doubled.collect(), out)


@SETTINGS
@given(loans=loan_rows, accounts=account_rows)
def test_loan_risk_keeps_one_row_per_loan_row(spark, loans, accounts):
    silver_loans = clean_entity(spark.createDataFrame(loans, FEED_SCHEMAS["loans"]), LOANS,
                                DEFAULT_RUN_TS)
    silver_accounts = clean_entity(
        spark.createDataFrame(accounts, FEED_SCHEMAS["deposit_accounts"]), ACCOUNTS,
        DEFAULT_RUN_TS)
    payments = spark.createDataFrame(
        [("P1", "LN1", None, 1.0, "ACH", "Failed", "f", "x", "h", 2024, 1)],
        "payment_id string, loan_id string, payment_date date, amount double, method string, "
        "status string, silver_payments_ingestion_time string, bronze_file_name string, "
        "row_hash string, payment_year int, payment_month int")
    risk = gold.loan_risk_scoring(silver_loans, payments, silver_accounts)
    assert risk.count() == silver_loans.count()
    rows = risk.collect()
    for r in rows:
        if r.loan_id == "LN1":
            k = sum(1 for x in silver_loans.collect() if x.loan_id == "LN1")
            assert r.num_payments == k and r.failed_payments == k
        else:
            assert r.num_payments is None


def test_engine_plans_have_no_python_or_cartesian(spark):
    from tests.conftest import data_dir
    from ledgerlake import jobs

    for job in (jobs.customer_360, jobs.customer_360_via_accounts, jobs.loan_risk_scoring,
                jobs.bronze_reject_report, jobs.date_parsing, jobs.ml_training_table,
                jobs.payments_by_customer, jobs.payments_by_loan, jobs.transactions_by_customer,
                jobs.duplicate_loan_fanout, jobs.orphan_payments, jobs.silver_loans_latest,
                jobs.silver_transactions_content_dedup, jobs.infer_bronze_schema,
                jobs.confusion_matrix, jobs.classification_report, jobs.alert_digest_batch):
        rows_only = {"publish": False} if "publish" in signature(job).parameters else {}
        plan = job(spark, data_dir("sf0.001"), **rows_only)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_gold_results_do_not_depend_on_shuffle_partitions(spark, partitions):
    from tests.conftest import data_dir
    from ledgerlake import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    reference = jobs.customer_360_via_accounts(spark, data_dir("odd")).collect()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = jobs.customer_360_via_accounts(spark, data_dir("odd")).collect()
        latest = jobs.silver_payments_latest(spark, data_dir("odd")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(again, reference)
    assert_same_rows(latest, jobs.silver_payments_latest(spark, data_dir("odd")).collect())
