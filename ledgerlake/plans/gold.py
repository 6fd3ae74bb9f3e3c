"""Gold tables: customer 360 and loan risk scoring.

Both are left-deep outer joins of one driving table with per-key rollups. Every rollup
comes out of its aggregate hash-partitioned on the join key, so the joins reuse that
partitioning and only the driving table is shuffled; nothing is forcibly broadcast, since
every input grows with the customer base (AQE still broadcasts a side that turns out small
at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import duration_years, status_flag
from ledgerlake.operators.rollups import (
    accounts_by_customer,
    balance_by_customer,
    loans_by_customer,
    payments_by_customer,
    payments_by_loan,
    transactions_by_account,
    transactions_by_customer,
)
from ledgerlake.specs import STATUS_DEFAULTED

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "dob", "email", "phone",
                    "address", "city", "state", "zip"]
MEASURES_360 = ["num_loans", "total_principal", "avg_interest_rate", "total_paid",
                "num_payments", "failed_payments", "num_accounts", "total_balance",
                "avg_balance", "suspended_accounts", "total_txn_amount", "txn_count"]


def customer_360(customers: DataFrame, loans: DataFrame, payments: DataFrame,
                 accounts: DataFrame, txns: DataFrame, txn_attribution: str = "id",
                 keep_ingestion_time: bool = True) -> DataFrame:
    """Each silver customer row with loan, payment, account and transaction measures.

    ``txn_attribution="id"`` attaches transaction totals whose account_id text equals the
    customer_id (legacy accounts carry their owner's id); ``"accounts"`` reaches customers
    through the accounts they own. ``keep_ingestion_time`` keeps the customer rows'
    silver ingestion time. Measures are NULL, not 0, when nothing matches; repeated customer
    rows receive equal measures.
    """
    if txn_attribution == "id":
        txn = transactions_by_account(txns).withColumnRenamed("account_id", "customer_id")
    elif txn_attribution == "accounts":
        txn = transactions_by_customer(txns, accounts)
    else:
        raise ValueError("txn_attribution must be 'id' or 'accounts'")
    keep = CUSTOMER_COLUMNS + (["silver_customers_ingestion_time"] if keep_ingestion_time else [])
    out = customers.select(*keep)
    for rollup in (loans_by_customer(loans), payments_by_customer(payments, loans),
                   accounts_by_customer(accounts), txn):
        out = out.join(rollup, "customer_id", "left")
    return out.select(*keep, *MEASURES_360)


def loan_risk_scoring(loans: DataFrame, payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each silver loan row with duration, payment history, owner balances and default flag.

    duration_years truncates days/365 toward zero; is_defaulted is 1 only for the exact
    status ``Defaulted``. Payment measures count a loan id's payments once per loan row.
    """
    base = loans.select(
        "loan_id", "customer_id", "loan_type", "principal", "interest_rate",
        duration_years("start_date", "end_date").alias("duration_years"),
        status_flag("status", STATUS_DEFAULTED).alias("is_defaulted"))
    return (base.join(payments_by_loan(payments, loans), "loan_id", "left")
            .join(balance_by_customer(accounts), "customer_id", "left")
            .select("loan_id", "customer_id", "loan_type", "principal", "interest_rate",
                    "duration_years", "total_paid", "num_payments", "failed_payments",
                    "avg_balance", "num_accounts", F.col("is_defaulted").cast("int")))
