"""Reference SQL (DuckDB dialect) for the data-quality audits."""

from __future__ import annotations

from ledgerlake.plans.silver_sql import date_sql, percent_sql, silver_ctes, silver_sql
from ledgerlake.specs import SPECS

_DATE_SOURCES = [("bank_customers", "dob"), ("deposit_accounts", "open_date"),
                 ("loans", "start_date"), ("loans", "end_date"),
                 ("loan_payments", "payment_date"), ("account_txns", "txn_date")]

DATE_PARSING_SQL = (
    "SELECT raw_text, " + date_sql("raw_text") + " AS parsed FROM ("
    + " UNION ".join(f"SELECT {c} AS raw_text FROM {t} WHERE {c} IS NOT NULL"
                     for t, c in _DATE_SOURCES)
    + ") r")

INTEREST_RATE_PARSING_SQL = (
    "SELECT raw_text, " + percent_sql("raw_text") + " AS rate FROM "
    "(SELECT DISTINCT interest_rate AS raw_text FROM loans WHERE interest_rate IS NOT NULL) r")

_CUSTOMER_COLS = ["customer_id", "first_name", "last_name", "dob", "email", "phone",
                  "address", "city", "state", "zip", "src_file"]

ROW_FINGERPRINTS_SQL = (
    "SELECT customer_id, src_file, sha256(concat_ws('|', " + ", ".join(_CUSTOMER_COLS)
    + ")) AS row_hash FROM bank_customers")

# JSON object text with NULL-valued keys left out: each present key contributes
# '"name":<json string>', and the pieces are joined by commas.
ROW_FINGERPRINTS_JSON_SQL = (
    "SELECT customer_id, src_file, sha256('{' || concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '\"{c}\":' || CAST(to_json({c}) AS VARCHAR) END"
                for c in _CUSTOMER_COLS)
    + ") || '}') AS row_hash FROM bank_customers")


def _reject_row(entity: str) -> str:
    spec = SPECS[entity]
    missing = " OR ".join(
        f"({'date' if c in spec.dates else 'plain'} IS NULL)".replace(
            "date IS NULL", f"{date_sql(c)} IS NULL").replace("plain IS NULL", f"{c} IS NULL")
        for c in spec.required)
    return (
        f"SELECT '{entity}' AS entity, r.rows_read, r.rows_missing_required, "
        "r.rows_read - r.rows_missing_required - w.rows_written AS rows_duplicate, "
        "w.rows_written FROM "
        f"(SELECT count(*) AS rows_read, CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) "
        f"AS rows_missing_required FROM {spec.feed}) r, "
        f"(SELECT count(*) AS rows_written FROM ({silver_sql(spec)}) s) w")


BRONZE_REJECT_REPORT_SQL = " UNION ALL ".join(_reject_row(e) for e in SPECS)

ORPHAN_PAYMENTS_SQL = (
    f"{silver_ctes('loans', 'loan_payments')} SELECT p.payment_id, p.loan_id, p.payment_date, "
    "p.amount, p.status, p.bronze_file_name FROM s_loan_payments p "
    "WHERE NOT EXISTS (SELECT 1 FROM s_loans l WHERE l.loan_id = p.loan_id)")

DUPLICATE_LOAN_FANOUT_SQL = (
    f"{silver_ctes('loans', 'loan_payments')} SELECT l.loan_id, l.loan_rows, l.distinct_statuses, "
    "CAST(coalesce(p.payment_rows, 0) AS BIGINT) AS payment_rows, "
    "CAST(l.loan_rows * coalesce(p.payment_rows, 0) AS BIGINT) AS counted_payment_rows FROM "
    "(SELECT loan_id, count(*) AS loan_rows, count(DISTINCT status) AS distinct_statuses "
    "FROM s_loans GROUP BY loan_id HAVING count(*) > 1) l LEFT JOIN "
    "(SELECT loan_id, count(*) AS payment_rows FROM s_loan_payments GROUP BY loan_id) p "
    "ON l.loan_id = p.loan_id")
