"""Reference SQL (DuckDB dialect) for the gold tables and their rollups.

Written the direct way the tables are specified: payments joined to every loan row of
their loan, then grouped; totals joined back to the driving rows with outer joins.
"""

from __future__ import annotations

from ledgerlake.plans.silver_sql import silver_ctes

_ALL = silver_ctes("customers", "loans", "loan_payments", "accounts", "transactions")

PAYMENT_OWNER_BODY = ("SELECT p.*, l.customer_id FROM s_loan_payments p "
                      "LEFT JOIN s_loans l ON p.loan_id = l.loan_id")

LOANS_BY_CUSTOMER_BODY = (
    "SELECT customer_id, count(loan_id) AS num_loans, sum(principal) AS total_principal, "
    "avg(interest_rate) AS avg_interest_rate FROM s_loans GROUP BY customer_id")
PAYMENTS_BY_CUSTOMER_BODY = (
    "SELECT customer_id, sum(amount) AS total_paid, count(*) AS num_payments, "
    "CAST(count(*) FILTER (WHERE status = 'Failed') AS BIGINT) AS failed_payments "
    f"FROM ({PAYMENT_OWNER_BODY}) po GROUP BY customer_id")
PAYMENTS_BY_LOAN_BODY = (
    "SELECT loan_id, sum(amount) AS total_paid, count(*) AS num_payments, "
    "CAST(count(*) FILTER (WHERE status = 'Failed') AS BIGINT) AS failed_payments "
    f"FROM ({PAYMENT_OWNER_BODY}) po GROUP BY loan_id")
ACCOUNTS_BY_CUSTOMER_BODY = (
    "SELECT customer_id, count(account_id) AS num_accounts, sum(balance) AS total_balance, "
    "avg(balance) AS avg_balance, "
    "CAST(count(*) FILTER (WHERE status = 'Suspended') AS BIGINT) AS suspended_accounts "
    "FROM s_accounts GROUP BY customer_id")
BALANCE_BY_CUSTOMER_BODY = (
    "SELECT customer_id, avg(balance) AS avg_balance, count(account_id) AS num_accounts "
    "FROM s_accounts GROUP BY customer_id")
TRANSACTIONS_BY_ACCOUNT_BODY = (
    "SELECT account_id, sum(amount) AS total_txn_amount, count(*) AS txn_count "
    "FROM s_transactions GROUP BY account_id")
TRANSACTIONS_BY_CUSTOMER_BODY = (
    "SELECT a.customer_id, sum(t.amount) AS total_txn_amount, count(*) AS txn_count "
    "FROM s_transactions t JOIN (SELECT DISTINCT account_id, customer_id FROM s_accounts) a "
    "ON t.account_id = a.account_id GROUP BY a.customer_id")

LOANS_BY_CUSTOMER_SQL = f"{_ALL} {LOANS_BY_CUSTOMER_BODY}"
PAYMENT_OWNER_SQL = f"{_ALL} {PAYMENT_OWNER_BODY}"
PAYMENTS_BY_CUSTOMER_SQL = f"{_ALL} {PAYMENTS_BY_CUSTOMER_BODY}"
PAYMENTS_BY_LOAN_SQL = f"{_ALL} {PAYMENTS_BY_LOAN_BODY}"
ACCOUNTS_BY_CUSTOMER_SQL = f"{_ALL} {ACCOUNTS_BY_CUSTOMER_BODY}"
BALANCE_BY_CUSTOMER_SQL = f"{_ALL} {BALANCE_BY_CUSTOMER_BODY}"
TRANSACTIONS_BY_ACCOUNT_SQL = f"{_ALL} {TRANSACTIONS_BY_ACCOUNT_BODY}"
TRANSACTIONS_BY_CUSTOMER_SQL = f"{_ALL} {TRANSACTIONS_BY_CUSTOMER_BODY}"


def _customer_360(txn_body: str, keep_ingestion_time: bool = True) -> str:
    ts = "c.silver_customers_ingestion_time, " if keep_ingestion_time else ""
    return (
        f"{_ALL} SELECT c.customer_id, c.first_name, c.last_name, c.dob, c.email, c.phone, "
        f"c.address, c.city, c.state, c.zip, {ts}"
        "l.num_loans, l.total_principal, l.avg_interest_rate, p.total_paid, p.num_payments, "
        "p.failed_payments, a.num_accounts, a.total_balance, a.avg_balance, "
        "a.suspended_accounts, t.total_txn_amount, t.txn_count "
        f"FROM s_customers c LEFT JOIN ({LOANS_BY_CUSTOMER_BODY}) l ON c.customer_id = l.customer_id "
        f"LEFT JOIN ({PAYMENTS_BY_CUSTOMER_BODY}) p ON c.customer_id = p.customer_id "
        f"LEFT JOIN ({ACCOUNTS_BY_CUSTOMER_BODY}) a ON c.customer_id = a.customer_id "
        f"LEFT JOIN ({txn_body}) t ON c.customer_id = t.customer_id")


CUSTOMER_360_SQL = _customer_360(
    "SELECT account_id AS customer_id, total_txn_amount, txn_count "
    f"FROM ({TRANSACTIONS_BY_ACCOUNT_BODY}) x")
CUSTOMER_360_NO_INGESTION_TIME_SQL = _customer_360(
    "SELECT account_id AS customer_id, total_txn_amount, txn_count "
    f"FROM ({TRANSACTIONS_BY_ACCOUNT_BODY}) x", keep_ingestion_time=False)
CUSTOMER_360_VIA_ACCOUNTS_SQL = _customer_360(TRANSACTIONS_BY_CUSTOMER_BODY)

LOAN_RISK_SCORING_SQL = (
    f"{_ALL} SELECT l.loan_id, l.customer_id, l.loan_type, l.principal, l.interest_rate, "
    "CAST(trunc(date_diff('day', l.start_date, l.end_date) / 365) AS INTEGER) AS duration_years, "
    "p.total_paid, p.num_payments, p.failed_payments, b.avg_balance, b.num_accounts, "
    "CASE WHEN l.status = 'Defaulted' THEN 1 ELSE 0 END AS is_defaulted "
    f"FROM s_loans l LEFT JOIN ({PAYMENTS_BY_LOAN_BODY}) p ON l.loan_id = p.loan_id "
    f"LEFT JOIN ({BALANCE_BY_CUSTOMER_BODY}) b ON l.customer_id = b.customer_id")
