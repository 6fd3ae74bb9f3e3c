"""Rows are moved once on their way to a silver table, without their fingerprint. All rows are made up for the test."""

from __future__ import annotations

import re

import pytest

from ledgerlake import jobs
from ledgerlake.functions.lineage import DEFAULT_RUN_TS
from ledgerlake.operators import cleaning
from ledgerlake.operators.cleaning import clean_entity
from ledgerlake.plans.lending import current_rows
from ledgerlake.plans.silver import publish_silver
from ledgerlake.specs import FEED_SCHEMAS, TRANSACTIONS


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("feeds"))
    rows = {"account_txns": [(f"TX{i}", f"ACC{i % 40}", "Fee", 1.0, f"2024-{i % 12 + 1:02d}-05", "M", "L", "f.csv")
                             for i in range(2400)]}
    for feed, schema in FEED_SCHEMAS.items():
        spark.createDataFrame(rows.get(feed, []), schema).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("dedup", ["file", "content"])
@pytest.mark.parametrize("by_folder", [False, True])
def test_fingerprints_are_made_where_rows_arrive(spark, feeds, dedup, by_folder):
    bronze = spark.read.parquet(f"{feeds}/account_txns.parquet")
    plan = _plan(clean_entity(bronze, TRANSACTIONS, DEFAULT_RUN_TS, dedup, by_folder=by_folder))
    assert plan.count("Exchange ") == 1
    above, below = plan.split("Exchange ")
    assert "sha2(" in above and "sha2(" not in below and "Aggregate" not in below


@pytest.mark.parametrize("by_folder", [False, True])
def test_only_what_the_feed_holds_is_moved(spark, feeds, by_folder):
    bronze = spark.read.parquet(f"{feeds}/account_txns.parquet")
    plan = _plan(clean_entity(bronze, TRANSACTIONS, DEFAULT_RUN_TS, by_folder=by_folder))
    below = plan.split("Exchange ")[1].split("\n", 1)[1]
    assert "merchant" in below
    assert not any(c in below for c in ("_text", "_folder", TRANSACTIONS.ingestion_column))


def test_current_rows_move_each_value_once(spark, feeds):
    bronze = spark.read.parquet(f"{feeds}/account_txns.parquet")
    rows = current_rows(clean_entity(bronze, TRANSACTIONS, DEFAULT_RUN_TS), TRANSACTIONS)
    assert rows.count() == 2400
    chosen = rows._jdf.queryExecution().optimizedPlan().toString().split("Aggregate ")[1].split("\n")[0]
    assert chosen.count("merchant#") == 1 and "row_hash" not in chosen


@pytest.mark.parametrize("by_folder", [False, True])
def test_larger_feeds_are_dealt_to_more_tasks(spark, feeds, monkeypatch, by_folder):
    bronze = spark.read.parquet(f"{feeds}/account_txns.parquet")
    tasks = []
    for size in (4096, 1024, 256):
        monkeypatch.setattr(cleaning, "TASK_BYTES", size)
        plan = _plan(clean_entity(bronze, TRANSACTIONS, DEFAULT_RUN_TS, by_folder=by_folder))
        tasks.append(int(re.search(r", (\d+)\), REPARTITION_BY_NUM", plan)[1]))
    assert tasks[0] * 3 < tasks[1] < tasks[2] / 3


def test_a_task_gets_no_more_than_its_memory_holds(spark):
    feed = spark.range(1 << 20)
    assert cleaning._tasks(feed)[0] > (8 << 20) / (4 << 20)
    many = spark.range(1 << 25)
    assert cleaning._tasks(many)[0] > (256 << 20) / (4 << 20)


def test_folders_get_few_files(spark, feeds, tmp_path):
    bronze = spark.read.parquet(f"{feeds}/account_txns.parquet").repartition(16)
    rows = clean_entity(bronze, TRANSACTIONS, DEFAULT_RUN_TS, by_folder=True)
    table = publish_silver(rows, TRANSACTIONS, str(tmp_path), register=False, by_folder=True)
    assert table.count() == 2400
    assert len(table.inputFiles()) <= 12 + 8


@pytest.mark.parametrize("by_folder", [False, True])
def test_equal_texts_of_two_months_are_one_row(spark, by_folder):
    rows = [("TX1", "ACC1", "T|1.0|2024-01-01|M", 2.0, "2024-02-02", "N", "L", "f.csv"),
            ("TX1", "ACC1", "T", 1.0, "2024-01-01", "M|2.0|2024-02-02|N", "L", "f.csv"),
            ("TX2", "ACC1", "T", 1.0, "2024-01-01", "M", "L", "f.csv")]
    bronze = spark.createDataFrame(rows, FEED_SCHEMAS["account_txns"])
    out = clean_entity(bronze, TRANSACTIONS, DEFAULT_RUN_TS, by_folder=by_folder).collect()
    assert len(out) == len({r.row_hash for r in out}) == 2


def test_rejects_are_counted_after_rows_have_moved(spark, feeds):
    report = jobs.bronze_reject_report(spark, feeds)
    counts = {r.entity: tuple(r)[1:] for r in report.collect()}
    assert counts["transactions"] == (2400, 0, 0, 2400)
    for scan in _plan(jobs.bronze_reject_report(spark, feeds)).split("Exchange hashpartitioning")[1:]:
        assert "HashAggregate" not in scan.split("FileScan")[0]
