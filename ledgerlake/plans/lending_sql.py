"""Reference SQL (DuckDB dialect) for the loan book and the transaction reports."""

from __future__ import annotations

import re

from ledgerlake.plans.gold_sql import CUSTOMER_360_SQL
from ledgerlake.plans.silver_sql import silver_ctes, silver_sql
from ledgerlake.specs import SPECS, TRANSACTIONS


def current_cte(entity: str) -> str:
    """``c_<entity>``: the row of the greatest file for each id, ties by the business columns."""
    spec = SPECS[entity]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("bronze_file_name", *spec.business_columns))
    return (f"c_{entity} AS (SELECT * FROM s_{entity} QUALIFY row_number() OVER "
            f"(PARTITION BY {spec.entity_id} ORDER BY {order}) = 1)")


def _landed(col: str = "bronze_file_name") -> str:
    return f"TRY_CAST(regexp_extract({col}, 'ingest_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([^0-9]|$)', 1) AS DATE)"


_LENDING = f"{silver_ctes('loans', 'loan_payments')}, {current_cte('loans')}, {current_cte('loan_payments')}"

LOAN_STATUS_HISTORY_SQL = (
    f"{silver_ctes('loans')}, d AS (SELECT *, {_landed()} AS landed FROM s_loans), "
    f"r AS (SELECT * FROM d WHERE landed IS NOT NULL QUALIFY row_number() OVER (PARTITION BY "
    f"{', '.join(SPECS['loans'].business_columns)} ORDER BY landed, bronze_file_name) = 1), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY landed, bronze_file_name, status) AS i FROM r), "
    "m AS (SELECT *, sum(CASE WHEN status IS DISTINCT FROM before THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY loan_id ORDER BY i) AS period FROM (SELECT *, lag(status) OVER "
    "(PARTITION BY loan_id ORDER BY i) AS before FROM n) b), "
    "p AS (SELECT loan_id, CAST(period AS INTEGER) AS period_no, any_value(status) AS status, "
    "min(landed) AS valid_from FROM m GROUP BY loan_id, period) "
    "SELECT p.*, q.valid_from AS valid_to FROM p LEFT JOIN p q "
    "ON p.loan_id = q.loan_id AND q.period_no = p.period_no + 1")

LOAN_ARREARS_SQL = (
    f"{_LENDING}, s AS (SELECT loan_id, max(payment_date) AS last_success_date FROM c_loan_payments "
    "WHERE status = 'Successful' GROUP BY loan_id) "
    "SELECT l.loan_id, l.customer_id, l.status, s.last_success_date, min(p.payment_date) AS first_failed_date, "
    "count(*) AS open_failures, sum(p.amount) AS failed_amount FROM c_loans l "
    "JOIN c_loan_payments p ON p.loan_id = l.loan_id AND p.status = 'Failed' "
    "LEFT JOIN s ON s.loan_id = l.loan_id "
    "WHERE s.last_success_date IS NULL OR p.payment_date > s.last_success_date GROUP BY ALL")

LOAN_PORTFOLIO_KPIS_SQL = (
    f"{_LENDING}, p AS (SELECT loan_type, start_year, count(*) AS num_payments, "
    "CAST(count(*) FILTER (WHERE p.status = 'Failed') AS BIGINT) AS failed_payments "
    "FROM c_loan_payments p JOIN c_loans l ON p.loan_id = l.loan_id GROUP BY ALL), "
    "l AS (SELECT loan_type, start_year, count(*) AS num_loans, sum(principal) AS total_principal, "
    "avg(interest_rate) AS avg_interest_rate, CAST(count(*) FILTER (WHERE status = 'Defaulted') AS BIGINT) "
    "AS defaulted_loans FROM c_loans GROUP BY ALL) "
    "SELECT l.loan_type, l.start_year, num_loans, total_principal, avg_interest_rate, defaulted_loans, "
    "defaulted_loans / num_loans AS default_rate, num_payments, failed_payments FROM l LEFT JOIN p "
    "ON l.loan_type = p.loan_type AND l.start_year = p.start_year")

_ENTITIES = ("customers", "loans", "loan_payments", "accounts")
_MEASURES = CUSTOMER_360_SQL.removeprefix(silver_ctes("customers", "loans", "loan_payments", "accounts", "transactions"))
CUSTOMER_360_LATEST_SQL = (
    f"{silver_ctes(*_ENTITIES)}, {', '.join(map(current_cte, _ENTITIES))}, "
    f"c_transactions AS ({silver_sql(TRANSACTIONS, 'content')}) " + re.sub(r"\bs_", "c_", _MEASURES))

SETTLEMENT_ACCOUNT_DAILY_SQL = (
    f"{silver_ctes('transactions')} SELECT txn_date, txn_type, count(*) AS txn_count, "
    "sum(amount) AS total_amount FROM s_transactions WHERE account_id = 'ACC0000000007' GROUP BY ALL")

SILVER_TRANSACTIONS_LATE_ROWS_SQL = (
    f"{silver_ctes('transactions')}, d AS (SELECT txn_date, {_landed()} AS landed FROM s_transactions) "
    "SELECT CAST(year(landed) AS INTEGER) AS landing_year, CAST(month(landed) AS INTEGER) AS landing_month, "
    "count(*) AS late_rows FROM d WHERE landed - txn_date >= 30 GROUP BY ALL")

UNUSUAL_TRANSACTIONS_SQL = (
    f"WITH t AS ({silver_sql(TRANSACTIONS, 'content')}), u AS (SELECT *, "
    "count(*) OVER w AS prior_txns, avg(abs(amount)) OVER w AS usual_amount FROM t WINDOW w AS "
    "(PARTITION BY account_id ORDER BY txn_date RANGE BETWEEN INTERVAL 365 DAY PRECEDING "
    "AND INTERVAL 1 DAY PRECEDING)) "
    "SELECT txn_id, account_id, txn_date, txn_type, amount, merchant, location, prior_txns, usual_amount "
    "FROM u WHERE prior_txns >= 10 AND abs(amount) > 10 * usual_amount")
