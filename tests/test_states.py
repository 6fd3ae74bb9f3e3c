"""Table states: readers during refreshes and undo, expiry, and the jobs built on them."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import lakehouse
from ledgerlake.sources import states
from ledgerlake.sources.catalog import table_location
from ledgerlake.sources.storage import new_version_root
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SRC = data_dir("sf0.001")


def _write(spark, name: str, rows: int, **extra) -> str:
    df = spark.range(rows).withColumns({"p": F.col("id") % 5, **{k: F.lit(v) for k, v in extra.items()}})
    path = f"{new_version_root(spark)}/t"
    states.write_state(df, name, path, ("p",))
    return path


def test_a_reader_sees_only_whole_states(spark):
    name, seen, stop = "states_db.loop", [], threading.Event()
    _write(spark, name, 100)

    def read() -> None:
        while not stop.is_set():
            try:
                seen.append(spark.table(name).count())
            except Exception as error:  # a reader must never fail
                seen.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for n in (200, 300, 100, 200):
        _write(spark, name, n)
        states.undo_refresh(spark, name)
    stop.set()
    reader.join()
    assert len(seen) > 5 and set(seen) <= {100, 200, 300}


def test_undo_returns_to_the_state_that_was_replaced(spark):
    name = "states_db.undo"
    for n in (1, 2, 3):
        _write(spark, name, n)
    begun = spark.table(name)
    assert states.undo_refresh(spark, name) and spark.table(name).count() == 2
    assert begun.count() == 3
    _write(spark, name, 4)  # replaces 2, since 3 was undone
    assert [spark.read.parquet(s).count() for s in states.table_states(spark, name)] == [1, 2, 4]
    assert states.undo_refresh(spark, name) and states.undo_refresh(spark, name)
    assert not states.undo_refresh(spark, name) and spark.table(name).count() == 1


def test_empty_states_and_new_columns(spark):
    name = "states_db.shape"
    _write(spark, name, 0)
    assert spark.table(name).count() == 0
    _write(spark, name, 7, more="x")
    assert {r.more for r in spark.table(name).collect()} == {"x"}
    assert states.undo_refresh(spark, name) and spark.table(name).count() == 0
    _write(spark, name, 3)
    assert spark.table(name).columns == ["id", "p"] and spark.table(name).count() == 3


def test_expired_states_are_deleted_once_no_read_can_need_them(spark):
    name = "states_db.expiry"
    paths = [_write(spark, name, n) for n in range(1, 6)]
    states.undo_refresh(spark, name)
    old = states.expire_states(spark, name, keep=2, longest_read=3600)
    assert [os.path.basename(os.path.dirname(p)) for p in old] == [
        os.path.basename(os.path.dirname(paths[i])) for i in (0, 1, 4)]
    assert all(os.path.exists(p) for p in paths)  # someone may still read them
    assert states.expire_states(spark, name, keep=2, longest_read=0) == []
    assert [os.path.exists(p) for p in paths] == [False, False, True, True, False]
    assert spark.table(name).count() == 4 and states.undo_refresh(spark, name)
    for n in range(6):
        _write(spark, name, n)
        states.expire_states(spark, name, keep=1, longest_read=0)
    assert len(states.table_states(spark, name)) == 1 and spark.table(name).count() == 5


def test_a_failed_write_leaves_nothing_behind(spark):
    name = "states_db.stopped"
    _write(spark, name, 5)
    bad = spark.range(9).select("id", F.raise_error(F.lit("stopped for this test")).cast("int").alias("p"))
    path = f"{new_version_root(spark)}/t"
    with pytest.raises(Exception, match="stopped"):
        states.write_state(bad, name, path, ("p",))
    assert not os.path.exists(path) and spark.table(name).count() == 5


def test_restore_brings_back_every_table(spark, monkeypatch):
    monkeypatch.setattr(lakehouse, "_new_lake", lambda: "restored_")
    counts = {r.table_name: r for r in jobs.lakehouse_restore(spark, SRC, cutoff="2024-12-31").collect()}
    assert {t: r.refreshed_rows for t, r in counts.items()} == dict(jobs.lakehouse_refresh(spark, SRC).collect())
    first = lakehouse.refresh_tables(spark, SRC, None, jobs.RUN_TS, "2024-12-31", "first_")
    for table, name in lakehouse.lake_tables("restored_").items():
        expected = first[table]
        assert counts[table].restored_rows == expected.count() < counts[table].refreshed_rows
        assert_same_rows(spark.table(name).select(*expected.columns).collect(), expected.collect())


def test_expiry_lists_every_state(spark, monkeypatch):
    monkeypatch.setattr(lakehouse, "_new_lake", lambda: "expired_")
    rows = jobs.lakehouse_expiry(spark, SRC, cutoffs=["2025-06-30", "1999-01-01"]).collect()
    assert len(rows) == 3 * 7 and {r.row_count for r in rows if r.state_no == 1} == {0}
    assert {(r.state_no, r.is_kept) for r in rows} == {(1, False), (2, True), (3, True)}
    newest = {r.table_name: r.row_count for r in rows if r.state_no == 3}
    for table, name in lakehouse.lake_tables("expired_").items():
        assert spark.table(name).count() == newest[table]
        assert os.path.exists(table_location(spark, name).removeprefix("file:"))
        assert states.expire_states(spark, name, longest_read=0) == []
