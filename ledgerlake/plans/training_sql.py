"""Reference SQL (DuckDB dialect) for the model training data and the split."""

from __future__ import annotations

from ledgerlake.plans.silver_sql import date_sql, percent_sql

ML_CLEAN_LOANS_BODY = (
    "SELECT loan_id, customer_id, loan_type, " + date_sql("start_date") + " AS start_date, "
    + date_sql("nullif(end_date, '9999-99-99')") + " AS end_date, principal, "
    + percent_sql("interest_rate") + " AS interest_rate, status FROM loans")
ML_CLEAN_LOANS_SQL = (
    f"SELECT * FROM ({ML_CLEAN_LOANS_BODY}) x WHERE loan_id IS NOT NULL "
    "AND customer_id IS NOT NULL AND start_date IS NOT NULL AND principal IS NOT NULL")

ML_CLEAN_PAYMENTS_SQL = (
    "SELECT payment_id, loan_id, " + date_sql("nullif(payment_date, 'N/A')")
    + " AS payment_date, coalesce(amount, 0.0) AS amount, coalesce(method, 'Unknown') AS method, "
    "coalesce(status, 'Unknown') AS status FROM loan_payments WHERE loan_id IS NOT NULL")

PAYMENT_FEATURES_SQL = (
    "SELECT loan_id, sum(amount) AS total_payment_amount, count(*) AS num_payments, "
    "CAST(count(*) FILTER (WHERE status = 'Successful') AS BIGINT) AS num_successful, "
    "CAST(count(*) FILTER (WHERE status = 'Pending') AS BIGINT) AS num_pending, "
    "CAST(count(*) FILTER (WHERE status = 'Failed') AS BIGINT) AS num_failed, "
    "CAST(count(*) FILTER (WHERE status = 'Unknown') AS BIGINT) AS num_unknown, "
    "CASE WHEN count(*) FILTER (WHERE status = 'Failed') > 0 THEN 1 ELSE 0 END AS default_label "
    f"FROM ({ML_CLEAN_PAYMENTS_SQL}) p GROUP BY loan_id")

ML_TRAINING_TABLE_SQL = (
    "SELECT * FROM (SELECT l.loan_id, l.customer_id, l.loan_type, l.principal, "
    "l.interest_rate, f.total_payment_amount, f.num_payments, f.num_successful, "
    "f.num_pending, f.num_failed, f.num_unknown, f.default_label "
    f"FROM ({ML_CLEAN_LOANS_SQL}) l JOIN ({PAYMENT_FEATURES_SQL}) f ON l.loan_id = f.loan_id) t "
    "WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND loan_type IS NOT NULL "
    "AND principal IS NOT NULL AND interest_rate IS NOT NULL "
    "AND total_payment_amount IS NOT NULL")

_BUCKET = "CAST(('0x' || left(md5('42:' || loan_id), 8))::BIGINT % 100 AS INTEGER)"

TRAIN_TEST_SPLIT_SQL = (
    f"SELECT loan_id, customer_id, {_BUCKET} AS bucket, {_BUCKET} < 20 AS is_test "
    f"FROM ({ML_TRAINING_TABLE_SQL}) t")

ASSEMBLE_FEATURES_SQL = (
    "SELECT loan_id, [CAST(principal AS DOUBLE), interest_rate, total_payment_amount, "
    "CAST(num_payments AS DOUBLE), CAST(num_successful AS DOUBLE), CAST(num_pending AS DOUBLE), "
    "CAST(num_failed AS DOUBLE), CAST(num_unknown AS DOUBLE)] AS features, "
    f"CAST(default_label AS DOUBLE) AS label FROM ({ML_TRAINING_TABLE_SQL}) t")
