"""Table states: what each refresh wrote, which one readers see, and how to go back.

Every refresh writes a table anew, into a folder of its own. The catalog entry says where the current
state lies, and moving it is one step of the catalog: a reader gets all of one state or all of another,
and one that has begun goes on with the files it began with. A table property lists the folders of the
states so far. What stands after the current one there was undone, or never took effect because the
refresh stopped, and doesn't count.
"""

from __future__ import annotations

import json
import time
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.catalog import (
    ENTRIES,
    declare_entry,
    qualified,
    quoted,
    sql_string,
    table_location,
)
from ledgerlake.sources.storage import (
    delete_folder,
    path_exists,
    schema_differences,
    storage_order,
    write_partitioned,
)

STATES_PROPERTY = "ledgerlake.states"

#: Folders of states that this process wrote, and since when nobody begins to read them (None: current).
_WRITTEN: dict[str, float | None] = {}
_EXPIRED: set[str] = set()
_WRITTEN_LOCK = RLock()


def _listed(spark: SparkSession, name: str) -> list[str]:
    row = spark.sql(f"SHOW TBLPROPERTIES {quoted(name)} ('{STATES_PROPERTY}')").first()
    return json.loads(row["value"]) if row and row["value"].startswith("[") else []


def _list_states(spark: SparkSession, name: str, states: list[str]) -> None:
    spark.sql(f"ALTER TABLE {quoted(name)} SET TBLPROPERTIES "
              f"('{STATES_PROPERTY}' = {sql_string(json.dumps(states))})")


def table_states(spark: SparkSession, name: str) -> list[str]:
    """Folders of the table's states, the oldest first and the current one last."""
    now, listed = table_location(spark, name), _listed(spark, name)
    return listed[:listed.index(now) + 1] if now in listed else [now]


def _move(spark: SparkSession, name: str, path: str) -> None:
    before = table_location(spark, name)
    spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION {sql_string(path)}")
    spark.catalog.refreshTable(name)  # drops what a reader may have cached just before the move
    with _WRITTEN_LOCK:
        if before in _WRITTEN and before != path:
            _WRITTEN[before] = time.monotonic()
        if path in _WRITTEN:
            _WRITTEN[path] = None


def publish_state(df: DataFrame, name: str, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Make the finished Parquet folder ``path``, which holds ``df``, the state that table ``name`` shows.

    New columns are added to the entry first, where they read as NULL. Only where a column is gone or
    has another type is the entry made anew, and readers may miss the table for that moment.
    """
    spark, path = df.sparkSession, qualified(df.sparkSession, path)
    schema = storage_order(df.schema, partition_by)
    with ENTRIES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name.split('.')[0])}")
        exists = spark.catalog.tableExists(name)
        states = table_states(spark, name) if exists else []
        changes = schema_differences(spark.table(name).schema, schema) if exists else []
        parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition] if exists else []
        if exists and parts == list(partition_by) and all(c[1] in ("added", "moved") for c in changes):
            if added := [(c, kind) for c, change, _, kind in changes if change == "added"]:
                spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS "
                          f"({', '.join(f'{quoted(c)} {kind}' for c, kind in added)})")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
            declare_entry(spark, name, path, schema, partition_by)
        if path not in states[-1:]:
            _list_states(spark, name, [*states, path])
        _move(spark, name, path)


def undo_refresh(spark: SparkSession, name: str) -> bool:
    """Show the state before the current one again; False if there is none."""
    with ENTRIES:
        states = table_states(spark, name)
        if len(states) < 2:
            return False
        _move(spark, name, states[-2])
        return True


def expire_states(spark: SparkSession, name: str, keep: int = 2, longest_read: float = 86_400) -> list[str]:
    """Forget all but the newest ``keep`` states and return the folders that are no longer needed.

    States that this process wrote are deleted once ``longest_read`` seconds have passed since they were
    current, so that no reader that began on one loses its files; call this again later for the rest.
    Folders of earlier runs are only returned: remove them by the storage's own rules.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    with ENTRIES:
        states, listed = table_states(spark, name), _listed(spark, name)
        old = [s for s in dict.fromkeys([*listed, *states]) if s not in states[-keep:]]
        _list_states(spark, name, states[-keep:])
    with _WRITTEN_LOCK:
        _EXPIRED.update(s for s in old if s in _WRITTEN)
        unread = [s for s in _EXPIRED if time.monotonic() - (_WRITTEN[s] or 0) >= longest_read]
        for path in unread:
            delete_folder(spark, path)
            _EXPIRED.remove(path)
            del _WRITTEN[path]
    return old


def write_state(df: DataFrame, name: str, path: str, partition_by: tuple[str, ...] = (),
                register: bool = True, by_folder: bool = False) -> None:
    """Write ``df`` to the new folder ``path`` and let table ``name`` show it. A write that fails leaves
    nothing behind."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(path)
    try:
        write_partitioned(df, path, partition_by, by_folder=by_folder)
    except BaseException:
        delete_folder(df.sparkSession, path)
        raise
    if register:
        with _WRITTEN_LOCK:
            _WRITTEN[qualified(df.sparkSession, path)] = None
        publish_state(df, name, path, partition_by)
