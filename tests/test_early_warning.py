"""Probabilities of failing payments rank them well and use nothing from a payment's date or later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import early_warning, lending
from ledgerlake.plans.silver import silver
from ledgerlake.specs import SPECS
from tests.conftest import data_dir


def _day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def test_history_holds_earlier_days_only(spark):
    # Made-up payments: two loans, one with several payments a day.
    rows = [("a", "L1", _day(1), "Failed"), ("b", "L1", _day(1), "Successful"), ("c", "L1", _day(3), "Failed"),
            ("d", "L1", _day(3), "failed"), ("e", "L1", _day(9), None), ("f", "L2", _day(2), "Failed")]
    payments = spark.createDataFrame(rows, "payment_id string, loan_id string, payment_date date, status string")
    found = {r["payment_id"]: (r["payments_before"], r["failed_before"], r["last_failure"])
             for r in early_warning.with_history(payments).collect()}
    assert found == {"a": (0, 0, None), "b": (0, 0, None), "c": (2, 1, _day(1)), "d": (2, 1, _day(1)),
                     "e": (4, 2, _day(3)), "f": (0, 0, None)}


def _ranking(pairs: list[tuple[float, bool]]) -> float:
    """Chance that a random failed payment scores above a random other one; ties count half."""
    failed, other = ([s for s, f in pairs if f is kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in failed for b in other) / (len(failed) * len(other))


def test_scores_rank_failures_and_match_their_share(spark):
    scores = jobs.payment_failure_scores(spark, data_dir("sf0.01"))
    rates = lending.current_rows(silver(spark, data_dir("sf0.01"), "loans"), SPECS["loans"]).select("loan_id", "interest_rate")
    rows = scores.join(rates, "loan_id").collect()
    assert len({r["payment_id"] for r in rows}) == len(rows) and all(0 <= r["failure_probability"] <= 1 for r in rows)
    assert min(r["payment_date"] for r in rows) >= dt.date(2025, 1, 1)
    failed = sum(r["has_failed"] for r in rows)
    assert failed >= 100 and len(rows) - failed >= 100
    by_rate = _ranking([(r["interest_rate"] or 0, r["has_failed"]) for r in rows])
    assert _ranking([(r["failure_probability"], r["has_failed"]) for r in rows]) >= by_rate - 0.03
    assert sum(r["failure_probability"] for r in rows) / len(rows) == pytest.approx(failed / len(rows), abs=0.05)


def test_a_payment_and_later_ones_do_not_change_its_probability(spark):
    loans, payments = (lending.current_rows(silver(spark, data_dir("sf0.01"), e), SPECS[e]) for e in ("loans", "loan_payments"))
    before = {r["payment_id"]: r for r in early_warning.payment_failure_scores(loans, payments, "2025-01-01").collect()}
    middle = sorted(r["payment_date"] for r in before.values())[len(before) // 2]
    # all payments of one day go another way, and those after it never happen
    changed = payments.where(F.col("payment_date") <= F.lit(middle)).withColumn(
        "status", F.when(F.col("payment_date") == F.lit(middle), F.lit("Failed")).otherwise(F.col("status")))
    after = early_warning.payment_failure_scores(loans, changed, "2025-01-01").collect()
    assert len(after) >= len(before) // 2
    assert all(r["failure_probability"] == before[r["payment_id"]]["failure_probability"] for r in after)


def test_no_payments_and_one_class(spark):
    loans = spark.createDataFrame([("L1", 5.0, 100.0, _day(1), None)],
                                  "loan_id string, interest_rate double, principal double, start_date date, end_date date")
    payments = spark.createDataFrame([("a", "L1", _day(2), "Successful"), ("b", "L1", _day(5), None), ("c", "L9", _day(5), "Failed")],
                                     "payment_id string, loan_id string, payment_date date, status string")
    found = early_warning.payment_failure_scores(loans, payments, "2025-01-03").collect()
    assert [(r["payment_id"], r["has_failed"], r["failure_probability"]) for r in found] == [("b", False, 0.0)]
    assert early_warning.payment_failure_scores(loans, payments.limit(0), "2025-01-03").count() == 0
