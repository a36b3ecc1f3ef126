"""Dimension builds and refreshes over a data folder of landed change logs.

Each function takes (spark, data_dir) and returns the resulting table as a
DataFrame read back from what it wrote.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dimcraft.functions import columns as C
from dimcraft.operators import events as E
from dimcraft.operators import scd1, scd2
from dimcraft.plans import common
from dimcraft.plans import refresh as R
from dimcraft.sources import schemas
from dimcraft.sources.staging import Staging
from dimcraft.sources.tables import table_path
from dimcraft.spec import EMPLOYEE, EMPLOYEE_SPARSE, POSITION

AS_OF = "2024-12-31 00:00:00"


def scd1_full_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                      run_ts: datetime | None = None) -> DataFrame:
    """Current-state employee dimension from the whole full-image log; written clustered by key."""
    dim = scd1.stamp_audit(scd1.current_state(common.events(spark, data_dir), EMPLOYEE), run_ts or R.now_utc())
    return common.store(spark, warehouse).write(R.CURRENT_TABLE, dim, cluster_by=EMPLOYEE.keys, colocated=True)


def scd1_sparse_full_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                             run_ts: datetime | None = None) -> DataFrame:
    """Current-state dimension from the sparse log (NULL means unchanged)."""
    dim = scd1.stamp_audit(scd1.current_state_sparse(common.sparse_events(spark, data_dir), EMPLOYEE_SPARSE),
                           run_ts or R.now_utc())
    return common.store(spark, warehouse).write("dim_employee_sparse", dim, cluster_by=EMPLOYEE.keys, colocated=True)


def scd1_position_current(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Current position per employee from the position log; latest event wins."""
    dim = scd1.current_state(common.positions(spark, data_dir), POSITION)
    return common.store(spark, warehouse).write("dim_position", dim, cluster_by=POSITION.keys, colocated=True)


def scd2_full_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                      run_ts: datetime | None = None) -> DataFrame:
    """Full-history employee dimension from the whole full-image log."""
    hist = scd2.build(common.events(spark, data_dir), EMPLOYEE, run_ts or R.now_utc())
    return common.store(spark, warehouse).write(R.HISTORY_TABLE, hist, cluster_by=("employee_id", "valid_from"),
                                                colocated=True)


def scd2_sparse_full_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                             run_ts: datetime | None = None) -> DataFrame:
    """Full-history dimension from the sparse log (hydrated, same versioning rules)."""
    hist = scd2.build(common.sparse_events(spark, data_dir), EMPLOYEE_SPARSE, run_ts or R.now_utc())
    return common.store(spark, warehouse).write("dim_employee_history_sparse", hist,
                                                cluster_by=("employee_id", "valid_from"), colocated=True)


def scd2_position_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Position history: title, location, manager and FTE over time, employee-history rules."""
    hist = scd2.history(common.positions(spark, data_dir), POSITION)
    return common.store(spark, warehouse).write("dim_position_history", hist,
                                                cluster_by=("employee_id", "valid_from"), colocated=True)


def _previous_run(as_of: str, hours: int) -> datetime:
    return C.utc(as_of) - timedelta(hours=hours)


def scd1_incremental_merge(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_hours: int = 24,
                           warehouse: str | None = None) -> DataFrame:
    """Two scheduled runs from an empty store: a first full build at as_of - lookback, then
    the incremental run at ``as_of`` that merges the lookback batch with the source-time guard."""
    events, store = common.events(spark, data_dir), common.run_store(spark, "scd1_incremental", warehouse)
    R.refresh_current(spark, events, store, _previous_run(as_of, lookback_hours), EMPLOYEE)
    return R.refresh_current(spark, events, store, as_of, EMPLOYEE, lookback_hours=lookback_hours)


def scd1_sparse_incremental(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_hours: int = 24,
                            warehouse: str | None = None) -> DataFrame:
    """Sparse-feed refresh: first build at as_of - lookback, then replay of the touched keys at as_of."""
    events, store = common.sparse_events(spark, data_dir), common.run_store(spark, "scd1_sparse_incr", warehouse)
    R.refresh_current_sparse(spark, events, store, _previous_run(as_of, lookback_hours), EMPLOYEE_SPARSE)
    return R.refresh_current_sparse(spark, events, store, as_of, EMPLOYEE_SPARSE, lookback_hours=lookback_hours)


def scd2_incremental(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_hours: int = 24,
                     warehouse: str | None = None) -> DataFrame:
    """History refresh: first build at as_of - lookback, then touched-key rebuild at as_of."""
    events, store = common.events(spark, data_dir), common.run_store(spark, "scd2_incremental", warehouse)
    R.refresh_history(spark, events, store, _previous_run(as_of, lookback_hours), EMPLOYEE)
    return R.refresh_history(spark, events, store, as_of, EMPLOYEE, lookback_hours=lookback_hours)


def scd2_sparse_incremental(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_hours: int = 24,
                            warehouse: str | None = None) -> DataFrame:
    """Sparse-feed history refresh: first build at as_of - lookback, then touched-key rebuild at as_of.

    Partial events are hydrated from each touched key's whole history, so the
    result equals a full sparse-history build over everything that had arrived.
    """
    events, store = common.sparse_events(spark, data_dir), common.run_store(spark, "scd2_sparse_incr", warehouse)
    table = "dim_employee_history_sparse"
    R.refresh_history(spark, events, store, _previous_run(as_of, lookback_hours), EMPLOYEE_SPARSE, table=table)
    return R.refresh_history(spark, events, store, as_of, EMPLOYEE_SPARSE, table=table, lookback_hours=lookback_hours)


def scd2_position_incremental(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_hours: int = 24,
                              warehouse: str | None = None) -> DataFrame:
    """Position history refresh: first build at as_of - lookback, then touched-key rebuild at as_of."""
    events, store = common.positions(spark, data_dir), common.run_store(spark, "scd2_position_incr", warehouse)
    table = "dim_position_history"
    R.refresh_history(spark, events, store, _previous_run(as_of, lookback_hours), POSITION, table=table)
    return R.refresh_history(spark, events, store, as_of, POSITION, table=table, lookback_hours=lookback_hours)


def scd1_outage_catch_up(spark: SparkSession, data_dir: str, last_success: str = "2024-12-20 00:00:00",
                         as_of: str = AS_OF, warehouse: str | None = None) -> DataFrame:
    """A run at ``last_success`` stores its bookmark; after an outage longer than the lookback the
    run at ``as_of`` reads everything ingested after that bookmark, not only the last 24 hours."""
    events, store = common.events(spark, data_dir), common.run_store(spark, "scd1_catch_up", warehouse)
    R.refresh_current(spark, events, store, last_success, EMPLOYEE)
    return R.refresh_current(spark, events, store, as_of, EMPLOYEE)


def scheduled_refresh(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """The 30-minute entry point run twice from staging: the landed files are loaded into the
    staging table (partitioned by ingest date), the first run builds both dimensions in full, the
    second (30 minutes later) refreshes them from the new arrivals, reading only their date
    partitions.  Returns the current dimension."""
    staged, store = _staged(spark, data_dir, "scheduled", warehouse)
    R.scheduled_refresh(spark, staged, store, C.utc(as_of) - timedelta(minutes=30), EMPLOYEE)
    return R.scheduled_refresh(spark, staged, store, as_of, EMPLOYEE)[R.CURRENT_TABLE]


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logical change, carrying its latest delivery's source system and batch."""
    out = E.dedupe_events(common.events(spark, data_dir), EMPLOYEE, carry=("source_system", "_de_batch_id"))
    return out.select("employee_id", "full_name", "department", "salary", "_de_source_operation",
                      "_de_source_datetime", "_de_ingested_datetime", "source_system", "_de_batch_id")


def hydrate_sparse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse log as full images: each NULL filled from the key's last known value."""
    return E.hydrate(common.sparse_events(spark, data_dir), EMPLOYEE_SPARSE)


def latest_per_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's latest event of each operation value."""
    out = E.latest_per_operation(common.events(spark, data_dir), EMPLOYEE)
    return out.select("employee_id", "_de_source_operation", "full_name", "department", "salary",
                      "_de_source_datetime", "_de_ingested_datetime")


def record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change-log row with its case-insensitive, delimited record hash."""
    out = E.with_record_hash(common.events(spark, data_dir), EMPLOYEE, ("full_name", "department"), ("salary",))
    return out.select("employee_id", "_de_source_datetime", "_de_ingested_datetime", "_de_source_operation",
                      "record_hash")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """An entity key per (source system, employee id) that is unique across sources."""
    return E.surrogate_keys(common.events(spark, data_dir), EMPLOYEE)


def change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated change labelled open, close or no-op, as the history build sees it."""
    out = E.change_actions(common.events(spark, data_dir), EMPLOYEE)
    return out.select("employee_id", "event_seq", "_de_source_datetime", "_de_source_operation",
                      "_de_ingested_datetime", "action")


def _staged(spark: SparkSession, data_dir: str, name: str, warehouse: str | None) -> tuple[DataFrame, "common.TableStore"]:
    store = common.run_store(spark, name, warehouse)
    staging = Staging(spark, f"{store.root}/staging", schemas.EMPLOYEE_EVENTS)
    staging.load(table_path(data_dir, "employee_events"))
    return staging.read(), store


def scd1_replay_backfill(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Backfill the current dimension from empty, one ingest day at a time, in ingest order."""
    staged, store = _staged(spark, data_dir, "scd1_replay", warehouse)
    return R.replay_current(spark, staged, store, EMPLOYEE)


def scd2_replay_backfill(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Backfill the history from empty with touched-key rebuilds, one ingest day at a time."""
    staged, store = _staged(spark, data_dir, "scd2_replay", warehouse)
    return R.replay_history(spark, staged, store, EMPLOYEE)
