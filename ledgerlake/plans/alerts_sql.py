"""Reference SQL (DuckDB dialect) for the alert queries, at the default threshold of 3."""

from __future__ import annotations

from ledgerlake.plans.gold_sql import CUSTOMER_360_SQL
from ledgerlake.plans.silver_sql import silver_ctes

ALERT_THRESHOLD_SQL = 3

FAILED_PAYMENT_ALERTS_SQL = (
    "SELECT customer_id, first_name, last_name, failed_payments "
    f"FROM ({CUSTOMER_360_SQL}) c WHERE failed_payments > {ALERT_THRESHOLD_SQL}")

FAILED_PAYMENT_ALERTS_STREAM_SQL = (
    f"{silver_ctes('loans', 'loan_payments')} SELECT l.customer_id, "
    "CAST(count(*) FILTER (WHERE p.status = 'Failed') AS BIGINT) AS failed_payments "
    "FROM s_loan_payments p JOIN s_loans l ON p.loan_id = l.loan_id GROUP BY l.customer_id "
    f"HAVING count(*) FILTER (WHERE p.status = 'Failed') > {ALERT_THRESHOLD_SQL}")

# Line ends: CR LF, LF, CR, VT, FF, FS, GS, RS, NEL, LINE SEPARATOR, PARAGRAPH SEPARATOR.
_LINE_END = "\\r\\n|[\\n\\r\\x{0B}\\x{0C}\\x{1C}-\\x{1E}\\x{85}\\x{2028}\\x{2029}]"

_FILE_LINES = (
    "WITH f AS (SELECT bucket, object_key, min(event_time) AS event_time, "
    "arg_min(body, event_time) AS body FROM alert_files WHERE suffix(object_key, '.csv') "
    "GROUP BY bucket, object_key), "
    f"s AS (SELECT *, regexp_split_to_array(body, '{_LINE_END}') AS parts FROM f), "
    "l AS (SELECT bucket, object_key, event_time, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) "
    f"WHEN regexp_matches(body, '({_LINE_END})$') THEN parts[1:len(parts) - 1] "
    "ELSE parts END AS lines FROM s) ")

ALERT_FILE_LINES_SQL = (
    _FILE_LINES + "SELECT bucket, object_key, CAST(generate_subscripts(lines, 1) AS INTEGER) "
    "AS line_no, unnest(lines) AS line FROM l")

ALERT_DIGEST_SQL = (
    _FILE_LINES + "SELECT bucket, object_key, event_time, "
    "CAST(len(lines) - 1 AS BIGINT) AS customer_count, "
    "'High Failed Payments Alert' AS subject, "
    "'⚠️ High Failed Payments Detected' || chr(10) || chr(10) || CAST(len(lines) - 1 AS VARCHAR) "
    "|| ' customer(s) exceeded threshold.' || chr(10) || chr(10) || 'Details:' || chr(10) "
    "|| array_to_string(lines[2:], chr(10)) AS message FROM l WHERE len(lines) > 1")
