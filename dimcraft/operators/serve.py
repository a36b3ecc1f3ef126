"""Questions answered from the current and history dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators.asof import FAR_FUTURE, asof_attach
from dimcraft.operators.segments import previous_row
from dimcraft.spec import SkewPolicy


def current_value(dim: DataFrame, key: str, value, cols: list[str]) -> DataFrame:
    """One key's current attributes, active or not (a pushed-down key filter)."""
    return dim.filter(F.col(key) == F.lit(value)).select(key, *cols)


def active_roster(dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Active rows ordered by key."""
    return dim.filter(F.col("is_active")).select(key, *cols).orderBy(key)


def top_by(dim: DataFrame, key: str, col: str, cols: list[str], n: int = 1) -> DataFrame:
    """The n rows with the greatest ``col``; NULL never wins; ties go to the lowest key.

    ``orderBy().limit()`` plans as a per-partition top-n and a final merge
    (TakeOrderedAndProject), never a global sort.
    """
    return (dim.filter(F.col(col).isNotNull())
            .orderBy(F.col(col).desc(), F.col(key).asc()).limit(n).select(key, *cols))


def timeline(history: DataFrame, key: str, value, cols: list[str]) -> DataFrame:
    """Every version of a key in time order (valid_from, then valid_to with NULL last)."""
    return (history.filter(F.col(key) == F.lit(value))
            .select(key, "valid_from", "valid_to", *cols)
            .orderBy("valid_from", F.col("valid_to").asc_nulls_last()))


def snapshot_as_of(history: DataFrame, key: str, ts: datetime, cols: list[str]) -> DataFrame:
    """Distinct rows valid at ``ts`` under the half-open interval, ordered by key.

    Validity comes from the interval alone, so a key changed or deleted after
    ``ts`` still counts.
    """
    valid = C.valid_at("valid_from", "valid_to", C.ts_lit(ts))
    return history.filter(valid).select(key, *cols).distinct().orderBy(key)


def value_as_of(history: DataFrame, key: str, value, ts: datetime, cols: list[str]) -> DataFrame:
    """One key's attributes at ``ts``; no row before the first version or inside a gap."""
    valid = C.valid_at("valid_from", "valid_to", C.ts_lit(ts))
    return history.filter((F.col(key) == F.lit(value)) & valid).select(key, *cols)


def first_version(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Each key's earliest version (valid_from, then valid_to with NULL last).

    An aggregate over an ordered struct (NULL valid_to mapped to the end), so it
    reduces map-side instead of sorting every version of a key in one task.
    """
    far = F.coalesce(F.col("valid_to"), F.lit(datetime(9999, 12, 31)).cast("timestamp"))
    first = F.min(F.struct(F.col("valid_from").alias("_f"), far.alias("_t"), *[F.col(c) for c in cols]))
    return (history.groupBy(key).agg(first.alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols], F.col("_v._f").alias("valid_from")))


def current_versions(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Current state read from history: the open versions; deleted keys are absent."""
    return history.filter(F.col("is_current")).select(key, *cols, "valid_from")


def point_in_time_join(facts: DataFrame, history: DataFrame, key: str, ts: str,
                       history_cols: list[str], how: str = "inner", skew: SkewPolicy = SkewPolicy()) -> DataFrame:
    """Attach to each fact the version valid at the fact's time (half-open, NULL end open).

    An as-of join: facts and versions are merged per key in time order and the
    latest version start is carried forward, so the cost stays linear even for
    a key with many versions and facts.  ``how='inner'`` drops facts without a
    valid version; ``'left'`` keeps them with NULL version columns.  Zero-length
    versions never match.  Repeated facts give repeated rows.
    """
    attached = asof_attach(facts, history, key, ts, history_cols, skew)
    if how == "inner":
        attached = attached.filter(F.col("_v").isNotNull())
    return attached.select(*facts.columns, *[F.col(f"_v.{c}").alias(c) for c in history_cols])


def unmatched_facts(facts: DataFrame, history: DataFrame, key: str, ts: str, id_col: str,
                    skew: SkewPolicy = SkewPolicy()) -> DataFrame:
    """Facts that find no valid version, with the reason.

    'unknown_employee' when the key has no version, 'before_first_version'
    when the fact precedes the first version, else 'in_gap'.  The as-of join
    finds the facts; one small per-key aggregate of first starts gives the reason.
    """
    missing = asof_attach(facts, history, key, ts, [], skew).filter(F.col("_v").isNull()).drop("_v")
    firsts = history.groupBy(key).agg(F.min("valid_from").alias("_first_from"))
    reason = (F.when(F.col("_first_from").isNull(), F.lit("unknown_employee"))
              .when(F.col(ts) < F.col("_first_from"), F.lit("before_first_version"))
              .otherwise(F.lit("in_gap")))
    return missing.join(firsts, key, "left").select(id_col, key, ts, reason.alias("reason"))


def change_events(history: DataFrame, key: str, col: str, skew: SkewPolicy = SkewPolicy()) -> DataFrame:
    """Every change of ``col`` between consecutive versions of a key.

    Versions are ordered by valid_from, then valid_to with NULL last.
    ``after_gap`` is true when the previous version ended before this one began
    (the key was deleted in between).  The previous version comes from a
    window over (key, time segment), so a key with very many versions is
    split across tasks.
    """
    far = F.coalesce(F.col("valid_to"), F.lit(FAR_FUTURE).cast("timestamp"))
    order = [F.col("valid_from"), far, F.col(col)]
    value = F.struct(F.col(col).alias("v"), F.col("valid_to").alias("t"))
    prev = previous_row(history.select(key, "valid_from", "valid_to", col), [key], "valid_from", order, value, skew)
    changed = prev.filter(F.col("_prev").isNotNull() & ~F.col("_prev.v").eqNullSafe(F.col(col)))
    return changed.select(key, F.col("valid_from").alias("changed_at"), F.col("_prev.v").alias(f"old_{col}"),
                          F.col(col).alias(f"new_{col}"), (F.col(col) - F.col("_prev.v")).alias("delta"),
                          F.coalesce(F.col("_prev.t") < F.col("valid_from"), F.lit(False)).alias("after_gap"))


def covered_days(history: DataFrame, start: str, end: str, tick_offset_seconds: int = 0) -> DataFrame:
    """Adds ``_lo``/``_hi``: the first and last report day whose tick a version covers.

    A day's tick is 00:00 UTC plus ``tick_offset_seconds``; a version covers a
    tick when valid_from <= tick < valid_to (NULL valid_to open).  Versions
    covering no tick in [start, end] are dropped.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    offset = F.lit(tick_offset_seconds * 1_000_000)
    before = lambda c: F.timestamp_micros(F.unix_micros(F.col(c)) - offset - F.lit(1))
    first = F.date_add(C.utc_date(before("valid_from")), 1)
    last = F.when(F.col("valid_to").isNull(), hi).otherwise(C.utc_date(before("valid_to")))
    out = history.withColumn("_lo", F.greatest(first, lo)).withColumn("_hi", F.least(last, hi))
    return out.filter(F.col("_lo") <= F.col("_hi"))


def daily_totals(history: DataFrame, group: Column, measure: str | None, start: str, end: str,
                 tick_offset_seconds: int = 0) -> DataFrame:
    """Per day and group: versions valid at the day's tick and the sum of ``measure``.

    Each version adds +1 (and its measure) on its first covered day and takes
    it back the day after its last; a running sum per group over the days
    turns these deltas into daily totals.  The work is proportional to
    versions plus groups x days, never to versions x days.
    """
    spans = covered_days(history, start, end, tick_offset_seconds).withColumn("_g", group)
    m = (F.coalesce(F.col(measure), F.lit(0)) if measure else F.lit(0)).cast("long")
    # Each version's +1 on its first day and -1 on the day after its last, in one pass.
    end = F.lit(end).cast("date")
    delta = F.explode(F.filter(F.array(
        F.struct(F.col("_lo").alias("day"), F.lit(1).cast("long").alias("_dn"), m.alias("_dm")),
        F.when(F.col("_hi") < end, F.struct(F.date_add("_hi", 1).alias("day"), F.lit(-1).cast("long").alias("_dn"),
                                            (-m).alias("_dm")))), lambda d: d.isNotNull()))
    deltas = (spans.select("_g", delta.alias("_d")).select("_g", "_d.day", "_d._dn", "_d._dm")
              .groupBy("_g", "day").agg(F.sum("_dn").alias("_dn"), F.sum("_dm").alias("_dm")))
    w = Window.partitionBy("_g").orderBy("day")
    running = (deltas.withColumn("headcount", F.sum("_dn").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("measure_total", F.sum("_dm").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), end)))
    return (running.filter(F.col("headcount") > 0)
            .select(F.col("_g").alias("group"), F.explode(F.sequence("day", "_until")).alias("day"),
                    "headcount", "measure_total"))
