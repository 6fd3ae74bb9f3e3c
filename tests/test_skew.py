"""One account, one loan and one group of exact copies each hold a third of the rows.

The feed rows are generated here and made up for the test; results are compared with
brute-force counts in Python.
"""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerlake.functions.lineage import DEFAULT_RUN_TS
from ledgerlake.operators import rollups
from ledgerlake.operators.cleaning import clean_entity
from ledgerlake.specs import FEED_SCHEMAS, LOAN_PAYMENTS, LOANS, TRANSACTIONS

N = 9000


@pytest.fixture(scope="module")
def txns(spark):
    rows = []
    for i in range(N):
        if i % 3 == 0:
            acct = "ACC0000000007"
        else:
            acct = f"ACC{i % 400:010d}"
        rows.append((f"TX{i:012d}", acct, "Deposit", float(i % 97), "2024-05-01", "M", "L",
                     f"f{i % 5}.csv"))
    copies = [("TX999999999999", "ACC0000000001", "Fee", 1.0, "2024-05-02", "M", "L", "c.csv")]
    rows += copies * (N // 2)
    return rows, spark.createDataFrame(rows, FEED_SCHEMAS["account_txns"]).repartition(6)


def test_hot_account_and_copy_group_deduplicate_exactly(spark, txns):
    rows, df = txns
    silver = clean_entity(df, TRANSACTIONS, DEFAULT_RUN_TS)
    assert silver.count() == len(set(rows))
    per_account = {r.account_id: (r.txn_count, r.total_txn_amount)
                   for r in rollups.transactions_by_account(silver).collect()}
    expected = Counter(r[1] for r in set(rows))
    assert {k: v[0] for k, v in per_account.items()} == dict(expected)
    hot = sum(r[3] for r in set(rows) if r[1] == "ACC0000000007")
    assert per_account["ACC0000000007"][1] == pytest.approx(hot)


def test_hot_loan_payment_owner_keeps_every_row(spark):
    pays = [(f"PAY{i:011d}", "LN0000000001" if i % 3 == 0 else f"LN{i % 50:010d}",
             "2024-01-01", 10.0, "ACH", "Failed" if i % 2 else "Successful", "p.csv")
            for i in range(N)]
    loans = [("LN0000000001", "CUST1", "Auto", "2020-01-01", None, 1.0, "5%", "Active", "a.csv"),
             ("LN0000000001", "CUST1", "Auto", "2020-01-01", None, 1.0, "5%", "Closed", "b.csv")]
    loans += [(f"LN{i:010d}", f"CUST{i}", "Home", "2020-01-01", None, 1.0, "5%", "Active", "a.csv")
              for i in range(2, 50)]
    p = clean_entity(spark.createDataFrame(pays, FEED_SCHEMAS["loan_payments"]), LOAN_PAYMENTS,
                     DEFAULT_RUN_TS)
    ln = clean_entity(spark.createDataFrame(loans, FEED_SCHEMAS["loans"]), LOANS, DEFAULT_RUN_TS)
    k = Counter(r[0] for r in loans)
    expected_rows = sum(max(1, k.get(r[1], 0)) for r in pays)
    assert rollups.payment_owner(p, ln).count() == expected_rows
    by_loan = {r.loan_id: r.num_payments for r in rollups.payments_by_loan(p, ln).collect()}
    hot = sum(1 for r in pays if r[1] == "LN0000000001")
    assert by_loan["LN0000000001"] == 2 * hot
    by_customer = {r.customer_id: r.failed_payments
                   for r in rollups.payments_by_customer(p, ln).collect()}
    assert by_customer["CUST1"] == 2 * sum(1 for r in pays
                                           if r[1] == "LN0000000001" and r[5] == "Failed")
