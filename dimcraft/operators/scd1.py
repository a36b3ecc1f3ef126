"""Current-state dimension (SCD type 1): build, guarded upsert and drift repair."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators.events import latest_per_key
from dimcraft.spec import CdcSpec

AUDIT_COLUMNS = ("inserted_datetime", "inserted_by", "updated_datetime", "updated_by")
DEFAULT_ACTOR = "dimcraft"


def _finish(latest: DataFrame, spec: CdcSpec) -> DataFrame:
    return latest.select(*spec.keys, *spec.attrs, C.is_active(spec.op).alias("is_active"),
                         F.col(spec.op).alias("last_source_operation"),
                         F.col(spec.source_ts).alias("last_source_datetime"))


def current_state(events: DataFrame, spec: CdcSpec) -> DataFrame:
    """One row per key from full-image events: the latest (source time, ingest time) event wins.

    Attributes are copied from the winner as stored; ``is_active`` is true only
    for the exact operations 'create' and 'update', so deleted keys stay as
    inactive rows.  Redeliveries cannot change the winner, so no dedupe runs.
    """
    return _finish(latest_per_key(events, spec), spec)


def sparse_state(events: DataFrame, spec: CdcSpec) -> DataFrame:
    """Per key: for each attribute the (source time, ingest time, value) of the latest event
    carrying it, and the (source time, ingest time, operation) of the latest event.

    Merging two states is a max per column, so partial events can be folded in
    any grouping or order (map-side, per micro-batch) with the same result.
    """
    order = [F.col(spec.source_ts).alias("_s"), F.col(spec.ingest_ts).alias("_i")]
    per_attr = [F.max(F.when(F.col(a).isNotNull(), F.struct(*order, F.col(a).alias("_v")))).alias(f"_a_{a}")
                for a in spec.attrs]
    winner = F.max(F.struct(*order, F.col(spec.op).alias("_op"))).alias("_w")
    return events.groupBy(*spec.keys).agg(*per_attr, winner)


def merge_sparse_state(stored: DataFrame, batch: DataFrame, spec: CdcSpec) -> DataFrame:
    cols = [*[f"_a_{a}" for a in spec.attrs], "_w"]
    both = stored.select(*spec.keys, *cols).unionByName(batch.select(*spec.keys, *cols))
    return both.groupBy(*spec.keys).agg(*[F.max(c).alias(c) for c in cols])


def state_to_dimension(state: DataFrame, spec: CdcSpec, audit: tuple[str, ...] = ()) -> DataFrame:
    return state.select(*spec.keys, *[F.col(f"_a_{a}._v").alias(a) for a in spec.attrs],
                        C.is_active("_w._op").alias("is_active"),
                        F.col("_w._op").alias("last_source_operation"),
                        F.col("_w._s").alias("last_source_datetime"), *audit)


def current_state_sparse(events: DataFrame, spec: CdcSpec) -> DataFrame:
    """One row per key from sparse events (NULL means unchanged).

    Each attribute is the value of the latest event that carries it, across
    deletes; operation, source time and activity come from the latest event.
    One aggregate: a max over (source time, ingest time, value) per attribute,
    reduced map-side.
    """
    return state_to_dimension(sparse_state(events, spec), spec)


def build(events: DataFrame, spec: CdcSpec) -> DataFrame:
    return current_state_sparse(events, spec) if spec.sparse else current_state(events, spec)


def stamp_audit(rows: DataFrame, run_ts: datetime, actor: str = DEFAULT_ACTOR,
                existing: DataFrame | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Audit columns: ``updated_*`` is this run; ``inserted_*`` is kept from ``existing`` rows."""
    run = C.ts_lit(run_ts)
    if existing is None:
        return rows.select(*rows.columns, run.alias("inserted_datetime"), F.lit(actor).alias("inserted_by"),
                           run.alias("updated_datetime"), F.lit(actor).alias("updated_by"))
    old = existing.select(*keys, F.col("inserted_datetime").alias("_old_ins"), F.col("inserted_by").alias("_old_by"))
    return (rows.join(old, list(keys), "left")
            .select(*rows.columns,
                    F.coalesce(F.col("_old_ins"), run).alias("inserted_datetime"),
                    F.coalesce(F.col("_old_by"), F.lit(actor)).alias("inserted_by"),
                    run.alias("updated_datetime"), F.lit(actor).alias("updated_by")))


def merge_latest(target: DataFrame, latest: DataFrame, spec: CdcSpec, run_ts: datetime,
                 actor: str = DEFAULT_ACTOR, broadcast_keys: bool = False) -> DataFrame:
    """Guarded upsert of one row per key (the batch's latest event per key, as built by
    ``current_state``): a row is written when its key is new or its source time is >= the
    stored one; other stored rows stay.  Written rows keep the stored ``inserted_*``.

    The stored table is read twice: once narrowly (key, last source time and
    ``inserted_*``) for the batch's keys, and once in full for the output.
    With ``broadcast_keys`` (the caller has checked that ``latest`` is small)
    both joins against it are broadcast, so the stored table is never shuffled.
    """
    keys = list(spec.keys)
    hint = F.broadcast if broadcast_keys else (lambda d: d)
    lookup = (target.join(hint(latest.select(*keys)), keys, "left_semi")
              .select(*keys, F.col("last_source_datetime").alias("_stored_src"),
                      F.col("inserted_datetime").alias("_old_ins"), F.col("inserted_by").alias("_old_by"),
                      F.lit(True).alias("_found")))
    cand = latest.join(lookup, keys, "left")
    keep = F.col("_found").isNull() | (F.col("last_source_datetime") >= F.col("_stored_src"))
    run = C.ts_lit(run_ts)
    changes = cand.filter(keep).select(
        *latest.columns, F.coalesce(F.col("_old_ins"), run).alias("inserted_datetime"),
        F.coalesce(F.col("_old_by"), F.lit(actor)).alias("inserted_by"),
        run.alias("updated_datetime"), F.lit(actor).alias("updated_by"))
    kept = target.join(hint(changes.select(*keys)), keys, "left_anti")
    return kept.unionByName(changes.select(*target.columns)).select(*target.columns)


def merge(target: DataFrame | None, batch: DataFrame, spec: CdcSpec, run_ts: datetime,
          actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Apply one batch of full-image events to the current dimension (guarded upsert).

    Reduces the batch to its latest event per key first, so the merge gets one
    source row per key; with no target this is a full build.
    """
    latest = current_state(batch, spec)
    if target is None:
        return stamp_audit(latest, run_ts, actor)
    return merge_latest(target, latest, spec, run_ts, actor)


def replace_touched(target: DataFrame, rebuilt: DataFrame, touched: DataFrame, spec: CdcSpec, run_ts: datetime,
                    actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Replace the stored rows of the ``touched`` keys by ``rebuilt`` (rebuilt from their whole
    history), keeping ``inserted_*``.  Every key of ``rebuilt`` must be in ``touched``.

    The stored table is joined only against ``touched`` (broadcast it when a
    count proves it small): narrowly to fetch ``inserted_*`` and once in full
    for the output.
    """
    keys = list(spec.keys)
    old = (target.join(touched, keys, "left_semi")
           .select(*keys, F.col("inserted_datetime").alias("_old_ins"), F.col("inserted_by").alias("_old_by")))
    run = C.ts_lit(run_ts)
    stamped = rebuilt.join(old, keys, "left").select(
        *rebuilt.columns, F.coalesce(F.col("_old_ins"), run).alias("inserted_datetime"),
        F.coalesce(F.col("_old_by"), F.lit(actor)).alias("inserted_by"),
        run.alias("updated_datetime"), F.lit(actor).alias("updated_by"))
    kept = target.join(touched, keys, "left_anti")
    return kept.unionByName(stamped.select(*target.columns)).select(*target.columns)


def drifted_keys(dim: DataFrame, events: DataFrame, spec: CdcSpec) -> DataFrame:
    """Keys whose stored row trails staging (older last source time) or is missing."""
    keys = list(spec.keys)
    staged = events.groupBy(*keys).agg(F.max(spec.source_ts).alias("staging_last_source_datetime"))
    stored = dim.select(*keys, F.col("last_source_datetime").alias("stored_last_source_datetime"))
    both = staged.join(stored, keys, "left")
    trailing = (F.col("stored_last_source_datetime").isNull()
                | (F.col("stored_last_source_datetime") < F.col("staging_last_source_datetime")))
    return both.filter(trailing).select(*keys, "stored_last_source_datetime", "staging_last_source_datetime")



def replay_by_day(events: DataFrame, spec: CdcSpec, day_col: str, run_ts_of: Callable[[Column], Column],
                  actor: str = DEFAULT_ACTOR) -> tuple[DataFrame, DataFrame]:
    """Apply the batches of each ``day_col`` value in ascending order with the guarded upsert, in one pass.

    Sequential application has a closed form: after day d a key's stored
    source time is the running maximum of its daily winners' source times, so
    day d writes its winner exactly when that winner's source time is >= the
    maximum over the key's earlier days.  One aggregate gives each key's daily
    winner (reduced map-side) and one window over those rows (at most one per
    key and day, bounded by the calendar) decides every day's upserts.

    Returns (upserts, target): the rows each day's batch writes, tagged with
    the day, and the target after the last day.  ``inserted_*`` is the run of
    the first day that wrote a key, ``updated_*`` the run of the last.
    """
    keys = list(spec.keys)
    daily = latest_per_key(events, spec, by=(day_col,))
    by_day = Window.partitionBy(*keys).orderBy(day_col)
    before = F.max(spec.source_ts).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    written = (daily.withColumn("_before", before)
               .filter(F.col("_before").isNull() | (F.col(spec.source_ts) >= F.col("_before"))))
    whole_key = Window.partitionBy(*keys)
    upserts = written.select(
        *keys, *spec.attrs, C.is_active(spec.op).alias("is_active"),
        F.col(spec.op).alias("last_source_operation"), F.col(spec.source_ts).alias("last_source_datetime"),
        run_ts_of(F.min(day_col).over(whole_key)).alias("inserted_datetime"), F.lit(actor).alias("inserted_by"),
        run_ts_of(F.col(day_col)).alias("updated_datetime"), F.lit(actor).alias("updated_by"),
        day_col, F.max(day_col).over(whole_key).alias("_last_day"))
    target = upserts.filter(F.col(day_col) == F.col("_last_day")).drop(day_col, "_last_day")
    return upserts.drop("_last_day"), target
