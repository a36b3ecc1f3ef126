"""Scheduled refresh jobs over a staging table and a table store.

A run is ``refresh_*(spark, events, store, as_of)``: the first run of a table
builds it from every event ingested up to ``as_of``; later runs read only the
batch of new arrivals and merge it.  The batch is every event ingested after
the stored bookmark (the previous successful ``as_of``) or within the
lookback, whichever starts earlier, up to ``as_of``; so a run after an outage
longer than the lookback loses nothing.  The bookmark advances only with a
successful write, and rerunning with the same ``as_of`` changes no value.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators import events as E
from dimcraft.operators import scd1, scd2
from dimcraft.sources.store import TableStore, bounded_broadcast, materialize
from dimcraft.spec import CdcSpec

# Largest key set (rows) that a refresh broadcasts to the joins against the stored tables.
MAX_BROADCAST_KEYS = 2_000_000
CURRENT_TABLE = "dim_employee"
HISTORY_TABLE = "dim_employee_history"
COMPACT_TABLE = "staging_by_key"
KEY_RANGES = "staging_key_ranges"
# Rows of a compacted staging file, about and at most.
FILE_ROWS = 40_000
MOST_FILE_ROWS = 100_000


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def batch_window(events: DataFrame, spec: CdcSpec, as_of: datetime, lookback_hours: int,
                 bookmark: datetime | None) -> DataFrame:
    """Events ingested in the lookback or after the bookmark, up to ``as_of``; without a bookmark, all up to ``as_of``.

    On a staging table partitioned by ``ingest_date`` the same window is also
    stated on the partition column, so only the window's date folders are
    listed and read; on plain files the timestamp filter is pushed to the
    Parquet scan and skips row groups.
    """
    if bookmark is None:  # nothing says what the stored table has seen
        return upto(events, spec, as_of)
    ing = F.col(spec.ingest_ts)
    as_of = C.utc(as_of)
    lower = as_of - timedelta(hours=lookback_hours)
    recent = (ing >= C.ts_lit(lower)) | (ing > C.ts_lit(bookmark))
    lower = min(lower, C.utc(bookmark))
    batch = events.filter(recent & (ing <= C.ts_lit(as_of)))
    if "ingest_date" in events.columns:
        batch = batch.filter(F.col("ingest_date").between(F.lit(lower.date()), F.lit(as_of.date())))
    return batch


def upto(events: DataFrame, spec: CdcSpec, as_of: datetime) -> DataFrame:
    return events.filter(F.col(spec.ingest_ts) <= C.ts_lit(as_of))


def _touched(spark: SparkSession, events: DataFrame, spec: CdcSpec, as_of: datetime, lookback_hours: int,
             bookmark: datetime | None) -> DataFrame:
    """The batch's distinct keys, written once and broadcast when a count proves them small."""
    batch = batch_window(events, spec, as_of, lookback_hours, bookmark)
    touched = materialize(E.touched_keys(batch, spec), spark, "touched-keys")
    return bounded_broadcast(touched, MAX_BROADCAST_KEYS)[0]


def refresh_current(spark: SparkSession, events: DataFrame, store: TableStore, as_of, spec: CdcSpec,
                    table: str = CURRENT_TABLE, lookback_hours: int = 24, run_ts: datetime | None = None,
                    actor: str = scd1.DEFAULT_ACTOR) -> DataFrame:
    """Refresh the current-state dimension of full-image events (guarded upsert)."""
    as_of, run_ts = C.utc(as_of), run_ts or now_utc()
    target = store.read(table)
    if target is None:
        dim = scd1.stamp_audit(scd1.current_state(upto(events, spec, as_of), spec), run_ts, actor)
    else:
        batch = batch_window(events, spec, as_of, lookback_hours, store.bookmark(table))
        latest = materialize(scd1.current_state(batch, spec), spark, "batch-latest")
        latest, small = bounded_broadcast(latest, MAX_BROADCAST_KEYS)
        dim = scd1.merge_latest(target, latest, spec, run_ts, actor, broadcast_keys=small)
    return store.write(table, dim, cluster_by=tuple(spec.keys), bookmark=as_of)


def refresh_current_sparse(spark: SparkSession, events: DataFrame, store: TableStore, as_of, spec: CdcSpec,
                           table: str = CURRENT_TABLE, lookback_hours: int = 24,
                           run_ts: datetime | None = None, actor: str = scd1.DEFAULT_ACTOR) -> DataFrame:
    """Refresh the current-state dimension of a sparse feed by replaying touched keys.

    A partial event cannot be merged on its own: a stored value may be owned
    by an event the window does not contain, and a late event may own a
    column although a later event exists.  So every key touched by the batch
    is rebuilt from all of its events up to ``as_of`` and upserted.
    """
    as_of, run_ts = C.utc(as_of), run_ts or now_utc()
    target = store.read(table)
    known = upto(events, spec, as_of)
    if target is None:
        dim = scd1.stamp_audit(scd1.current_state_sparse(known, spec), run_ts, actor)
    else:
        touched = _touched(spark, events, spec, as_of, lookback_hours, store.bookmark(table))
        rebuilt = scd1.current_state_sparse(E.touched_history(known, spec, touched), spec)
        dim = scd1.replace_touched(target, rebuilt, touched, spec, run_ts, actor)
    return store.write(table, dim, cluster_by=tuple(spec.keys), bookmark=as_of)


def refresh_history(spark: SparkSession, events: DataFrame, store: TableStore, as_of, spec: CdcSpec,
                    table: str = HISTORY_TABLE, lookback_hours: int = 24, run_ts: datetime | None = None,
                    actor: str = scd1.DEFAULT_ACTOR) -> DataFrame:
    """Refresh the history dimension: rebuild every version of the touched keys.

    Stored rows of a touched key are replaced by entity key, so a late event
    that moves or removes a version start leaves no stale or second open row.
    """
    as_of, run_ts = C.utc(as_of), run_ts or now_utc()
    target = store.read(table)
    known = upto(events, spec, as_of)
    if target is None:
        hist = scd2.build(known, spec, run_ts, actor)
    else:
        touched = _touched(spark, events, spec, as_of, lookback_hours, store.bookmark(table))
        rebuilt = scd2.build(E.touched_history(known, spec, touched), spec, run_ts, actor)
        hist = scd2.replace_keys(target, rebuilt, touched, spec)
    return store.write(table, hist, cluster_by=(*spec.keys, "valid_from"), bookmark=as_of)


def compact_staging(events: DataFrame, store: TableStore, as_of, spec: CdcSpec, lookback_hours: int = 24) -> DataFrame:
    """Rewrite the staged events so that each key's lie together, and store every file's key range.

    Files are cut from one order by key and time, so ranges touch at their ends at most; a hot key spans several files.
    ``must_read`` marks the files with keys that the lookback touches.  All events of those keys lie in them.
    """
    as_of, key = C.utc(as_of), spec.keys[0]
    files = events.count() // FILE_ROWS + 1
    order = [key, spec.source_ts, spec.ingest_ts]
    table = store.write(COMPACT_TABLE, events.repartitionByRange(files, *order).sortWithinPartitions(*order), bookmark=as_of,
                        most_rows=MOST_FILE_ROWS)
    batch = batch_window(events, spec, as_of, lookback_hours, as_of - timedelta(hours=lookback_hours))
    touched = materialize(E.touched_keys(batch, spec).withColumn("_touched", F.lit(True)), events.sparkSession, "compact-touched")
    touched = bounded_broadcast(touched, MAX_BROADCAST_KEYS)[0]
    ranges = (table.select(key, F.col("_metadata.file_path").alias("file_name")).groupBy("file_name", key).agg(F.count(F.lit(1)).alias("rows"))
              .join(touched, key, "left").groupBy("file_name")
              .agg(F.min(key).alias(f"first_{key}"), F.max(key).alias(f"last_{key}"), F.sum("rows").alias("rows"),
                   F.coalesce(F.max("_touched"), F.lit(False)).alias("must_read")))
    return store.write(KEY_RANGES, ranges, bookmark=as_of)


def refresh_history_from_files(spark: SparkSession, store: TableStore, spec: CdcSpec, table: str = HISTORY_TABLE) -> DataFrame:
    """``refresh_history`` at the time of the last ``compact_staging``, reading only the files that it marked."""
    marked = [row["file_name"] for row in store.read(KEY_RANGES).filter("must_read").select("file_name").collect()]
    compact = store.read(COMPACT_TABLE)
    events = spark.read.schema(compact.schema).parquet(*marked) if marked else compact.limit(0)
    return refresh_history(spark, events, store, store.bookmark(KEY_RANGES), spec, table)


def scheduled_refresh(spark: SparkSession, events: DataFrame, store: TableStore, as_of, spec: CdcSpec,
                      lookback_hours: int = 24, run_ts: datetime | None = None) -> dict[str, DataFrame]:
    """The 30-minute run: refresh the current and the history dimension from staging."""
    run_ts = run_ts or now_utc()
    return {
        CURRENT_TABLE: refresh_current(spark, events, store, as_of, spec, lookback_hours=lookback_hours,
                                       run_ts=run_ts),
        HISTORY_TABLE: refresh_history(spark, events, store, as_of, spec, lookback_hours=lookback_hours,
                                       run_ts=run_ts),
    }


def heal_current(spark: SparkSession, events: DataFrame, store: TableStore, spec: CdcSpec,
                 table: str = CURRENT_TABLE, run_ts: datetime | None = None,
                 actor: str = scd1.DEFAULT_ACTOR) -> DataFrame:
    """Find keys whose stored row trails staging or is missing, rebuild and upsert them.

    Returns the drift report (key, stored and staging last source time); the
    repaired dimension is written as the table's next version.
    """
    run_ts = run_ts or now_utc()
    dim = store.read(table)
    report = scd1.drifted_keys(dim, events, spec)
    report = materialize(report, spark, "drift-report")
    keys = bounded_broadcast(report.select(*spec.keys), MAX_BROADCAST_KEYS)[0]
    rebuilt = scd1.build(E.touched_history(events, spec, keys), spec)
    healed = scd1.replace_touched(dim, rebuilt, keys, spec, run_ts, actor)
    store.write(table, healed, cluster_by=tuple(spec.keys), bookmark=store.bookmark(table))
    return report


def last_arrival(events: DataFrame, spec: CdcSpec) -> datetime | None:
    """The bookmark of a table built from all of these events."""
    return events.agg(F.max(spec.ingest_ts)).first()[0]


def end_of_day(day: Column) -> Column:
    """The last microsecond of a UTC date: the run time of that day's batch."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * F.lit(C.MICROS_PER_DAY) - 1)


def replay_current(spark: SparkSession, staged: DataFrame, store: TableStore, spec: CdcSpec,
                   table: str = CURRENT_TABLE, actor: str = scd1.DEFAULT_ACTOR) -> DataFrame:
    """Backfill the current dimension from empty by applying each ingest day's arrivals in order.

    All days are applied in one pass (see ``scd1.replay_by_day``): the upserts
    each day's batch makes are written partitioned by ingest date, and the
    target after the last day becomes the table's next version.
    """
    upserts, target = scd1.replay_by_day(staged, spec, "ingest_date", end_of_day, actor)
    store.write(f"{table}_daily_upserts", upserts, partition_by=("ingest_date",))
    return store.write(table, target, cluster_by=tuple(spec.keys), bookmark=last_arrival(staged, spec))


def replay_history(spark: SparkSession, staged: DataFrame, store: TableStore, spec: CdcSpec,
                   table: str = HISTORY_TABLE, actor: str = scd1.DEFAULT_ACTOR) -> DataFrame:
    """Backfill the history from empty with day-by-day touched-key rebuilds, in ingest order.

    A key's replacement on one day is superseded by its replacement on the
    next day that touches it, so after the last day every key holds the
    rebuild from all of its events ingested up to its last touched day (that
    is, all of its events), stamped with that day's run.  That end state is
    built in one pass instead of one rebuild per day.
    """
    last_day = staged.groupBy(*spec.keys).agg(end_of_day(F.max("ingest_date")).alias("_run"))
    versions = scd2.history(staged, spec)
    hist = versions.join(last_day, list(spec.keys))
    stamped = hist.select(*versions.columns,
                          F.col("_run").alias("inserted_datetime"), F.lit(actor).alias("inserted_by"),
                          F.col("_run").alias("updated_datetime"), F.lit(actor).alias("updated_by"))
    return store.write(table, stamped, cluster_by=(*spec.keys, "valid_from"), bookmark=last_arrival(staged, spec))
