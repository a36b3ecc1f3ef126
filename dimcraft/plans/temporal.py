"""Jobs across histories and time: daily bridge, unified timeline, bitemporal view, snapshot history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators import bitemporal, scd2, temporal
from dimcraft.operators.segments import counted
from dimcraft.plans import common
from dimcraft.plans.refresh import MAX_BROADCAST_KEYS
from dimcraft.sources.store import TableStore, bounded_broadcast, materialize
from dimcraft.sources.tables import read_table
from dimcraft.spec import EMPLOYEE, POSITION

E_COLS = ["full_name", "department", "salary"]
P_COLS = ["position_id", "job_title", "location", "manager_id"]
SNAPSHOT_HISTORY = "dim_employee_snapshot_history"


def daily_bridge_snapshot(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-12-31",
                          warehouse: str | None = None) -> DataFrame:
    """Employee and position history side by side at 00:00 UTC of each day; written partitioned by day."""
    e = scd2.history(common.events(spark, data_dir), EMPLOYEE)
    p = scd2.history(common.positions(spark, data_dir), POSITION)
    bridge = temporal.bridge_daily(e, p, "employee_id", E_COLS, P_COLS, start, end)
    return common.store(spark, warehouse).write("bridge_employee_position_daily", bridge, partition_by=("day",), colocated=True)


def unified_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timeline per employee from employee and position history, orphans and gaps kept.

    Both histories are written once, since the timeline takes its boundaries and its values from them.
    """
    logs = common.events(spark, data_dir), common.positions(spark, data_dir)
    skew = counted(EMPLOYEE.skew, ["employee_id"], *logs)
    e, p = [materialize(scd2.history(log, spec.with_skew(skew)), spark, "history") for log, spec in zip(logs, (EMPLOYEE, POSITION), strict=True)]
    return temporal.unified_history(e, p, "employee_id", E_COLS, [*P_COLS, "fte"], skew)


def bitemporal_as_of(spark: SparkSession, data_dir: str, valid_at: str = "2024-06-30 12:00:00",
                     known_at: str = "2024-07-01 00:00:00") -> DataFrame:
    """State at ``valid_at`` as known at ``known_at`` and as known now, flagging restatements."""
    events = common.events(spark, data_dir)
    then = scd2.history(events.filter(F.col("_de_ingested_datetime") <= C.ts_lit(known_at)), EMPLOYEE)
    now = scd2.history(events, EMPLOYEE)
    return temporal.bitemporal(then, now, "employee_id", ["department", "salary"], C.utc(valid_at))


def bitemporal_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Employee history with both times, when a state was valid and when it was known; written as a table."""
    rows = bitemporal.history(common.events(spark, data_dir), EMPLOYEE)
    return common.store(spark, warehouse).write("dim_employee_bitemporal", rows, cluster_by=("employee_id", "valid_from"), colocated=True)


def scd2_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee history built by comparing the source system's successive snapshots."""
    snaps = read_table(spark, data_dir, "source_snapshots")
    return scd2.from_snapshots(snaps, "employee_id", E_COLS)


def refresh_snapshot_history(snapshot: DataFrame, store: TableStore, table: str = SNAPSHOT_HISTORY) -> DataFrame:
    """Add the rows of one more source snapshot to the stored snapshot history; earlier snapshots aren't read."""
    stored = store.read(table)
    if stored is None:
        return store.write(table, scd2.from_snapshots(snapshot, "employee_id", E_COLS), cluster_by=("employee_id", "valid_from"))
    return store.write(table, scd2.apply_snapshot(stored, snapshot, "employee_id", E_COLS), cluster_by=("employee_id", "valid_from"))


def employee_lifecycle_events(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Employee and position history as one stream of lifecycle events; written as a table."""
    text = lambda cols: {c: F.col(c).cast("string") for c in cols}
    e = temporal.lifecycle_events(scd2.history(common.events(spark, data_dir), EMPLOYEE), "employee_id", text(E_COLS))
    p = temporal.lifecycle_events(scd2.history(common.positions(spark, data_dir), POSITION), "employee_id",
                                  text(P_COLS) | {"fte": F.col("fte").cast("decimal(10,1)").cast("string")})
    both = e.withColumn("history", F.lit("employee")).unionByName(p.withColumn("history", F.lit("position")))
    events = both.select("employee_id", "event_ts", "history", "event_type", "attribute", "old_value", "new_value")
    return common.store(spark, warehouse).write("employee_lifecycle_events", events, cluster_by=("employee_id", "event_ts"))


def refresh_hourly_bridge(events: DataFrame, positions: DataFrame, store: TableStore, as_of: datetime,
                          table: str = "bridge_employee_position_hourly", hours: int = 168) -> DataFrame:
    """Bring the rolling bridge of the last ``hours`` full hours up to ``as_of``.

    Employees with an event that arrived since the last run, or that took effect since its last tick, are
    rebuilt over the whole window, which restates older ticks too.  For all others nothing changed since the
    last tick, so their newest stored row is carried into the new ticks.  Ticks before the window go.  An employee's
    ticks stay side by side, where they take little room, and stored rows are copied without a shuffle or a sort.
    """
    spark, as_of = events.sparkSession, C.utc(as_of)
    last = as_of.replace(minute=0, second=0, microsecond=0)
    first = last - timedelta(hours=hours - 1)
    known = [(log.filter(F.col(spec.ingest_ts) <= C.ts_lit(as_of)), spec)
             for log, spec in ((events, EMPLOYEE), (positions, POSITION))]
    stored, bookmark = store.read(table), store.bookmark(table)
    build = lambda logs: temporal.bridge_hourly(*[scd2.history(log, spec) for log, spec in logs], "employee_id",
                                                E_COLS, P_COLS, first, last)
    if stored is None or bookmark is None:
        return store.write(table, build(known), bookmark=as_of)
    bookmark = C.utc(bookmark)
    seen = bookmark.replace(minute=0, second=0, microsecond=0)
    fresh = [log.filter((F.col(spec.ingest_ts) > C.ts_lit(bookmark))
                        | F.col(spec.source_ts).between(C.ts_lit(seen), C.ts_lit(as_of))).select("employee_id")
             for log, spec in known]
    touched = materialize(fresh[0].union(fresh[1]).distinct(), spark, "bridge-touched")
    touched = bounded_broadcast(touched, MAX_BROADCAST_KEYS)[0]
    rebuilt = build([(log.join(touched, "employee_id", "left_semi"), spec) for log, spec in known])
    kept = stored.join(touched, "employee_id", "left_anti")
    new = [C.ts_lit(seen + timedelta(hours=h + 1)) for h in range(int((last - seen).total_seconds()) // 3600)]
    carried = F.when(F.col("tick") == C.ts_lit(seen), F.array("tick", *new)).otherwise(F.array("tick"))
    bridge = kept.withColumn("tick", F.explode(carried)).filter(F.col("tick") >= C.ts_lit(first)).unionByName(rebuilt)
    return store.write(table, bridge, bookmark=as_of)
