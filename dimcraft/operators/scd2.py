"""Full-history dimension (SCD type 2): versions with half-open validity intervals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators.events import classify_changes, prepare_history_events, sequence_order
from dimcraft.operators.scd1 import DEFAULT_ACTOR, stamp_audit
from dimcraft.operators.segments import SEG, by_heat, ordered_struct, pinned, seg_window
from dimcraft.spec import CdcSpec


def version_intervals(marked: DataFrame, spec: CdcSpec, segmented: bool) -> DataFrame:
    """Each 'open' event starts a version that ends at the next 'open' or 'close' of its key.

    The next boundary is a ``lead`` over the boundary events of a segment; the
    last boundary of a hot key's segment takes the first boundary of the next
    segment that has one.
    """
    keys = list(spec.keys)
    order = sequence_order(spec)
    bounds = pinned(marked.filter(F.col("action").isNotNull()), segmented, "bounds")
    w = seg_window(spec, segmented).orderBy(*order)
    local = bounds.withColumn("_next", F.lead(spec.source_ts, 1).over(w))
    nxt = F.col("_next")
    if segmented:
        first_in_seg = (bounds.groupBy(*keys, SEG)
                        .agg(F.min(ordered_struct(order, t=F.col(spec.source_ts))).getField("t").alias("_first")))
        after = first_in_seg.select(*keys, SEG, F.lead("_first", 1).over(Window.partitionBy(*keys).orderBy(SEG))
                                    .alias("_next_seg"))
        local = local.join(after, [*keys, SEG], "left")
        nxt = F.coalesce(F.col("_next"), F.col("_next_seg"))
    return (local.filter(F.col("action") == "open")
            .select(*keys, *spec.attrs, F.col(spec.source_ts).alias("valid_from"), nxt.alias("valid_to")))


def finish_versions(versions: DataFrame, spec: CdcSpec) -> DataFrame:
    """Adds ``scd2_key`` (MD5 of key '|' valid_from epoch micros) and the open-version flags."""
    is_open = F.col("valid_to").isNull()
    return versions.select(C.version_key(list(spec.keys), "valid_from").alias("scd2_key"),
                           *spec.keys, *spec.attrs, "valid_from", "valid_to",
                           is_open.alias("is_current"), is_open.alias("is_active"))


def history(events: DataFrame, spec: CdcSpec, hydrate: bool = True, drop_zero_length: bool = False) -> DataFrame:
    """Full history from a change log, without audit columns.

    Deliveries of the same change count once at their latest ingest time; each
    attribute is forward-filled per key in (source time, ingest time) order
    (``hydrate=False`` keeps real NULLs for feeds that can clear a field);
    events are sequenced by source time, operation rank and ingest time; a
    delete closes the open version, and the first event, an event after a
    delete, or a change of attributes opens one.  Zero-length versions from
    changes at one instant are kept unless ``drop_zero_length``, which also
    makes ``scd2_key`` unique.  A key with only deletes has no row.
    """
    def build(ev: DataFrame, segmented: bool, spec: CdcSpec) -> DataFrame:
        prepared = prepare_history_events(ev, spec, segmented, hydrate_values=hydrate)
        return version_intervals(classify_changes(prepared, spec, segmented), spec, segmented)
    versions = by_heat(events.select(*spec.event_columns), spec, build)
    if drop_zero_length:
        versions = versions.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    return finish_versions(versions, spec)


def build(events: DataFrame, spec: CdcSpec, run_ts: datetime, actor: str = DEFAULT_ACTOR,
          hydrate: bool = True) -> DataFrame:
    """History with audit columns; a rebuild restamps both ``inserted_*`` and ``updated_*``."""
    return stamp_audit(history(events, spec, hydrate), run_ts, actor)


def replace_keys(stored: DataFrame, rebuilt: DataFrame, touched: DataFrame, spec: CdcSpec) -> DataFrame:
    """Drop every stored row of the touched keys (by entity key, not version key) and add the rebuild.

    Matching on the entity key means a late event that moves or removes a
    version start leaves no stale row behind.
    """
    kept = stored.join(touched, list(spec.keys), "left_anti")
    return kept.unionByName(rebuilt.select(*stored.columns)).select(*stored.columns)


def apply_snapshot(stored: DataFrame, snapshot: DataFrame, key: str, attrs: list[str], ts_col: str = "snapshot_ts",
                   status_col: str = "status", active_status: str = "ACTIVE") -> DataFrame:
    """A snapshot history after one more snapshot, without reading any earlier snapshot again.

    Open versions that the snapshot doesn't confirm (the key is absent, inactive or changed) close at its time, and keys
    that are active without a confirmed version open one.  Applying snapshots one by one gives what ``from_snapshots``
    builds at once; applying the newest one again changes nothing.  ``snapshot`` holds the rows of one snapshot, a key once.
    """
    values = lambda: F.struct(*[F.col(a) for a in attrs])
    active = snapshot.filter(F.col(status_col) == F.lit(active_status)).select(key, values().alias("_now"))
    taken = snapshot.agg(F.max(ts_col)).scalar()
    both = stored.filter("is_current").withColumn("_was", values()).join(active, key, "full").withColumn("_taken", taken)
    same = F.col("_was").eqNullSafe(F.col("_now"))
    row = lambda values, start, end: F.struct(*[values[a].alias(a) for a in attrs], start.alias("valid_from"), end.alias("valid_to"))
    open_end = F.lit(None).cast("timestamp")
    kept = F.when(F.col("_was").isNotNull(), row(F.col("_was"), F.col("valid_from"), F.when(~same, F.col("_taken"))))
    opened = F.when(F.col("_now").isNotNull() & ~same, row(F.col("_now"), F.col("_taken"), open_end))
    changed = both.select(key, F.explode(F.array_compact(F.array(kept, opened))).alias("_v")).select(key, "_v.*")
    changed = changed.withColumn("is_current", F.col("valid_to").isNull())
    return stored.filter("not is_current").unionByName(changed.select(*stored.columns))


def from_snapshots(snapshots: DataFrame, key: str, attrs: list[str], ts_col: str = "snapshot_ts",
                   status_col: str = "status", active_status: str = "ACTIVE") -> DataFrame:
    """History from successive full snapshots of a source (state, not change events).

    A key that is active in a snapshot continues its version when the previous
    snapshot held it active with the same values; otherwise it opens a new
    version there.  A version closes at the snapshot after the last one of its
    run (the key is absent, inactive or changed there), or stays open.  Runs
    are numbered by a running sum per key, so no rows are paired up.
    """
    times = snapshots.select(ts_col).distinct()
    times = times.withColumn("_tn", F.row_number().over(Window.orderBy(ts_col)))
    state = F.struct(*[F.col(a) for a in attrs])
    active = F.coalesce(F.col(status_col) == F.lit(active_status), F.lit(False))
    rows = (snapshots.join(times, ts_col)
            .select(key, ts_col, "_tn", state.alias("_state"), active.alias("_active")))
    w = Window.partitionBy(key).orderBy("_tn")
    continues = ((F.lag("_tn").over(w) == F.col("_tn") - 1) & F.lag("_active").over(w)
                 & F.lag("_state").over(w).eqNullSafe(F.col("_state")))
    flagged = rows.withColumn("_opens", ~F.coalesce(continues, F.lit(False))).filter(F.col("_active"))
    runs = flagged.withColumn(
        "_run", F.sum(F.col("_opens").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = (runs.groupBy(key, "_run")
                .agg(F.min(F.struct("_tn", F.col(ts_col).alias("_from"), "_state")).alias("_first"),
                     F.max("_tn").alias("_last_tn")))
    closes = times.select(F.col("_tn").alias("_close_tn"), F.col(ts_col).alias("valid_to"))
    closed = versions.join(closes, F.col("_close_tn") == F.col("_last_tn") + 1, "left")
    return closed.select(key, *[F.col(f"_first._state.{a}").alias(a) for a in attrs],
                         F.col("_first._from").alias("valid_from"), "valid_to",
                         F.col("valid_to").isNull().alias("is_current"))
