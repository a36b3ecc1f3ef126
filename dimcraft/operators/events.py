"""Change-log operators: dedupe, hydrate, latest event, batch selection, sequencing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators.segments import (SEG, assign_segments, by_heat, forward_fill, ordered_struct, parts, pinned,
                                        seg_window)
from dimcraft.spec import CdcSpec


def hydration_order(spec: CdcSpec) -> list[Column]:
    """(source time, ingest time), then operation and attributes to make the order total."""
    return [F.col(spec.source_ts), F.col(spec.ingest_ts), F.col(spec.op), *[F.col(a) for a in spec.attrs]]


def sequence_order(spec: CdcSpec) -> list[Column]:
    """History order: source time, operation rank (delete, update, create, other), ingest time.

    With ``spec.tie_order == "arrival"`` events tied on source time keep their
    arrival order instead, as hydration and the current-state build do.
    """
    if spec.tie_order == "arrival":
        return [F.col(spec.source_ts), F.col(spec.ingest_ts), C.operation_rank(spec.op), F.col(spec.op),
                *[F.col(a) for a in spec.attrs]]
    return [F.col(spec.source_ts), C.operation_rank(spec.op), F.col(spec.ingest_ts), F.col(spec.op),
            *[F.col(a) for a in spec.attrs]]


def dedupe_events(events: DataFrame, spec: CdcSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per logical change (key, source time, operation, attributes; NULL equals NULL).

    Keeps the latest delivery's ingest time and, for ``carry`` columns, that
    delivery's values.  A grouping aggregate, so copies collapse map-side.
    """
    group = [*spec.keys, spec.source_ts, spec.op, *spec.attrs]
    if not carry:
        return events.groupBy(*group).agg(F.max(spec.ingest_ts).alias(spec.ingest_ts))
    latest = F.max(F.struct(F.col(spec.ingest_ts).alias("_i"), *[F.col(c) for c in carry]))
    return (events.groupBy(*group).agg(latest.alias("_d"))
            .select(*group, F.col("_d._i").alias(spec.ingest_ts), *[F.col(f"_d.{c}").alias(c) for c in carry]))


def hydrate(events: DataFrame, spec: CdcSpec) -> DataFrame:
    """Sparse events to full images: each attribute takes the key's last non-NULL value so far.

    Order is (source time, ingest time); values carry across deletes; leading
    NULLs stay.  One output row per input row.  Hot keys are split into time
    segments (see ``segments``).
    """
    cols = events.columns

    def build(ev: DataFrame, segmented: bool, spec: CdcSpec) -> DataFrame:
        seg = assign_segments(ev, spec, segmented)
        return forward_fill(seg, spec, hydration_order(spec), segmented).select(*cols)
    return by_heat(events, spec, build)


def latest_per_key(events: DataFrame, spec: CdcSpec, by: tuple[str, ...] = (),
                   carry: tuple[str, ...] | None = None) -> DataFrame:
    """The event with the greatest (source time, ingest time) per key (and ``by`` columns).

    An aggregate of a max over an ordered struct, so each task pre-reduces its
    rows before the shuffle and a hot key never lands whole in one task.
    """
    carry = tuple(spec.attrs) if carry is None else carry
    group = [*spec.keys, *by]
    rest = [c for c in [spec.op, *carry] if c not in group]
    winner = F.max(F.struct(F.col(spec.source_ts).alias("_s"), F.col(spec.ingest_ts).alias("_i"),
                            *[F.col(c) for c in rest]))
    return (events.groupBy(*group).agg(winner.alias("_w"))
            .select(*group, *[F.col(f"_w.{c}").alias(c) for c in rest],
                    F.col("_w._s").alias(spec.source_ts), F.col("_w._i").alias(spec.ingest_ts)))


def touched_keys(batch: DataFrame, spec: CdcSpec) -> DataFrame:
    return batch.select(*spec.keys).distinct()


def touched_history(events: DataFrame, spec: CdcSpec, touched: DataFrame) -> DataFrame:
    """The whole history of every touched key (a semi-join)."""
    return events.join(touched, list(spec.keys), "left_semi")


def classify_changes(deduped: DataFrame, spec: CdcSpec, segmented: bool) -> DataFrame:
    """Label hydrated, deduplicated events as 'open', 'close' or NULL (no-op).

    Sequence per key: source time, operation rank, ingest time.  A delete
    closes; an event opens when it is the key's first, follows a delete, or its
    attributes differ NULL-safely from the previous event's.  Adds ``event_seq``
    (1-based position within the key) and ``action``.  In the segmented path
    ``deduped`` carries ``_seg``.
    """
    keys, attrs = list(spec.keys), list(spec.attrs)
    deduped = pinned(deduped, segmented, "classify")
    order = sequence_order(spec)
    w = seg_window(spec, segmented).orderBy(*order)
    event = F.struct(*[F.col(a) for a in attrs], F.col(spec.op).alias("_op"))
    local = (deduped.withColumn("_rn", F.row_number().over(w))
             .withColumn("_prev", F.lag(event, 1).over(w)))
    if segmented:
        # Last event and size of each segment, handed to the next segment of the key.
        seg_sum = (deduped.groupBy(*keys, SEG)
                   .agg(F.max(ordered_struct(order, ev=event)).getField("ev").alias("_last_ev"),
                        F.count(F.lit(1)).alias("_n")))
        by_seg = Window.partitionBy(*keys).orderBy(SEG)
        handoff = seg_sum.select(
            *keys, SEG, F.lag("_last_ev", 1).over(by_seg).alias("_prev_seg_ev"),
            F.sum("_n").over(by_seg.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
        local = local.join(handoff, [*keys, SEG], "left")
        prev = F.when(F.col("_rn") == 1, F.col("_prev_seg_ev")).otherwise(F.col("_prev"))
        seq = (F.col("_rn") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    else:
        prev, seq = F.col("_prev"), F.col("_rn").cast("int")
    changed = C.differs([F.col(a) for a in attrs], [prev.getField(a) for a in attrs])
    action = (F.when(C.is_delete(spec.op), F.lit("close"))
              .when(prev.isNull() | C.is_delete(prev.getField("_op")) | changed, F.lit("open")))
    return local.select(*deduped.columns, seq.alias("event_seq"), action.alias("action"))


def prepare_history_events(events: DataFrame, spec: CdcSpec, segmented: bool, hydrate_values: bool = True) -> DataFrame:
    """Dedupe, segment and (optionally) hydrate the events of a history build."""
    seg = assign_segments(events.select(*spec.event_columns), spec, segmented)
    group = [*parts(spec, segmented), spec.source_ts, spec.op, *spec.attrs]
    deduped = seg.groupBy(*group).agg(F.max(spec.ingest_ts).alias(spec.ingest_ts))
    if hydrate_values:
        deduped = forward_fill(deduped, spec, hydration_order(spec), segmented)
    return deduped


def change_actions(events: DataFrame, spec: CdcSpec) -> DataFrame:
    """Deduplicated, hydrated events with their ``event_seq`` and ``action``."""
    cols = [*spec.keys, *spec.attrs, spec.op, spec.source_ts, spec.ingest_ts]

    def build(ev: DataFrame, segmented: bool, spec: CdcSpec) -> DataFrame:
        marked = classify_changes(prepare_history_events(ev, spec, segmented), spec, segmented)
        return marked.select(*cols, "event_seq", "action")
    return by_heat(events.select(*spec.event_columns), spec, build)


def latest_per_operation(events: DataFrame, spec: CdcSpec) -> DataFrame:
    """Each key's latest event of each operation value (exact text; NULL is its own group)."""
    return latest_per_key(events, spec, by=(spec.op,))


def with_record_hash(events: DataFrame, spec: CdcSpec, texts: tuple[str, ...], numbers: tuple[str, ...]) -> DataFrame:
    key = spec.keys[0]
    return events.withColumn("record_hash", C.record_hash(key, list(texts), list(numbers)))


def surrogate_keys(events: DataFrame, spec: CdcSpec, source_col: str = "source_system") -> DataFrame:
    """One entity key per (source system, business key), unique across sources.

    The key is a length-prefixed encoding of the pair ('<len>:<source>|<len>:<id>'),
    so it depends only on the pair and two pairs never share a value.
    """
    key = spec.keys[0]
    return (events.groupBy(source_col, key).agg(F.min(spec.ingest_ts).alias("first_seen_ingest"))
            .select(source_col, key, C.length_prefixed_key(source_col, key).alias("employee_sk"),
                    "first_seen_ingest"))
