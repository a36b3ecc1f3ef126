"""Time-aware joins and timelines: as-of attach, daily bridge, unified history, bitemporal view."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators import serve
from dimcraft.operators.asof import asof_attach
from dimcraft.operators.segments import next_row, running_sums
from dimcraft.sources.store import materialize
from dimcraft.spec import SkewPolicy


#: Rows of a daily bridge that one task writes, and the neighbouring days that it holds.
BRIDGE_TASK_ROWS = 2_000_000
BRIDGE_TASK_DAYS = 31


def _side_by_side(left: DataFrame, right: DataFrame, key: str, left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Per key the spans of ticks ``_lo`` to ``_hi`` in which neither side changes, with the columns of both.

    Both sides have numbered ticks ``_lo`` to ``_hi`` per version, which don't overlap.  Each version gives a point where it
    starts and one after its end; the last point of each side is carried forward.
    """
    def points(side: DataFrame, cols: list[str], name: str) -> DataFrame:
        version = F.struct(*cols)
        start = F.struct(F.col("_lo").alias("_at"), F.struct(version.alias("v")).alias(name))
        after = F.struct((F.col("_hi") + 1).alias("_at"), F.struct(F.when(F.lit(False), version).alias("v")).alias(name))
        return side.select(key, F.inline(F.array(start, after)))
    both = points(left, left_cols, "_l").unionByName(points(right, right_cols, "_r"), allowMissingColumns=True)
    # A version that starts where another ends is the greater of the two.
    changes = both.repartition(key).groupBy(key, "_at").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    order = Window.partitionBy(key).orderBy("_at")
    held = changes.select(key, F.col("_at").alias("_lo"), (F.lead("_at").over(order) - 1).alias("_hi"),
                          *[F.last(name, ignorenulls=True).over(order)["v"].alias(name) for name in ("_l", "_r")])
    return held.filter("_l is not null or _r is not null").select(
        key, "_lo", "_hi", *[F.col(f"_l.{c}").alias(c) for c in left_cols], *[F.col(f"_r.{c}").alias(c) for c in right_cols])


def bridge_daily(left: DataFrame, right: DataFrame, key: str, left_cols: list[str], right_cols: list[str],
                 start: str, end: str) -> DataFrame:
    """One row per (key, day) where either history has a version valid at the day's 00:00 UTC tick.

    The histories meet as spans of days.  These are dealt to tasks by about a month, and only there become days, so what moves
    between machines is no larger than the histories.  A task holds few days, whole enough to write them to a folder each.
    """
    def numbered(h: DataFrame, cols: list[str]) -> DataFrame:
        spans = serve.covered_days(h.select(key, "valid_from", "valid_to", *cols), start, end)
        return spans.select(key, *cols, F.unix_date("_lo").alias("_lo"), F.unix_date("_hi").alias("_hi"))
    spans = materialize(_side_by_side(numbered(left, left_cols), numbered(right, right_cols), key, left_cols, right_cols),
                        left.sparkSession, "bridge-spans")
    rows, first, last = spans.agg(F.coalesce(F.sum(F.col("_hi") - F.col("_lo") + 1), F.lit(0)),
                                  F.coalesce(F.min("_lo"), F.lit(0)), F.coalesce(F.max("_hi"), F.lit(0))).first()
    months = (last - first) // BRIDGE_TASK_DAYS + 1
    share = rows // (months * BRIDGE_TASK_ROWS) + 1
    month = lambda c: F.floor((F.col(c) - first) / BRIDGE_TASK_DAYS).cast("int")
    opens = F.col("_month") * BRIDGE_TASK_DAYS + first
    cut = (spans.withColumn("_month", F.explode(F.sequence(month("_lo"), month("_hi"))))
           .withColumns({"_lo": F.greatest("_lo", opens), "_hi": F.least("_hi", opens + BRIDGE_TASK_DAYS - 1)})
           .repartitionById(months * share, (F.col("_month") * share + F.pmod(F.xxhash64(key), F.lit(share))).cast("int")))
    return (cut.withColumn("_day", F.explode(F.sequence("_lo", "_hi")))
            .select(key, F.date_from_unix_date("_day").alias("day"), *left_cols, *right_cols))


def bridge_hourly(left: DataFrame, right: DataFrame, key: str, left_cols: list[str], right_cols: list[str],
                  first: datetime, last: datetime) -> DataFrame:
    """One row per (key, tick) where either history has a version valid at a full hour from ``first`` to ``last``.

    Rows come key by key in order of time; the histories meet as spans of hours, before these become rows.
    """
    hour = lambda t: int(t.timestamp()) // 3600

    def numbered(h: DataFrame, cols: list[str]) -> DataFrame:
        # The first full hour at or after an instant is the first one that a version starting there covers.
        reached = lambda c: F.ceil(F.unix_micros(c) / F.lit(C.MICROS_PER_HOUR)).cast("long")
        lo = F.greatest(reached("valid_from"), F.lit(hour(first)))
        hi = F.least(F.coalesce(reached("valid_to") - 1, F.lit(hour(last))), F.lit(hour(last)))
        return h.select(key, *cols, lo.alias("_lo"), hi.alias("_hi")).filter("_lo <= _hi")
    spans = _side_by_side(numbered(left, left_cols), numbered(right, right_cols), key, left_cols, right_cols)
    return (spans.withColumn("_hour", F.explode(F.sequence("_lo", "_hi")))
            .select(key, F.timestamp_seconds(F.col("_hour") * 3600).alias("tick"), *left_cols, *right_cols))


def transitions(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key and instant ``at``: the version that ends there (``before``) and the one that starts there (``after``).

    One of them is NULL at a start without a predecessor and at an end without a
    successor.  Versions of a key never overlap, and zero-length ones are left
    out, so there is at most one of each and a plain aggregate pairs them.
    """
    lasting = history.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    version = F.struct(*cols)
    ends = F.array(F.struct(F.col("valid_from").alias("at"), F.lit(True).alias("_starts")),
                   F.struct(F.col("valid_to").alias("at"), F.lit(False).alias("_starts")))
    points = lasting.select(key, version.alias("_v"), F.inline(ends)).filter(F.col("at").isNotNull())
    return points.groupBy(key, "at").agg(F.max(F.when(~F.col("_starts"), F.col("_v"))).alias("before"),
                                         F.max(F.when(F.col("_starts"), F.col("_v"))).alias("after"))


def monthly_turnover(history: DataFrame, key: str, group: Column, start: str, end: str) -> DataFrame:
    """Per ``group`` and month from ``start`` to ``end``: joiners, leavers and moves, with the headcount before and after.

    Opening headcounts are running
    sums of the moves of all earlier months, so no version is expanded to the
    months it covers and the figures always reconcile.
    """
    grouped = history.select(key, "valid_from", "valid_to", group.alias("_g"))
    moves = transitions(grouped, key, ["_g"])
    first = F.lit(start).cast("date")
    # Everything before the first month only counts towards its opening headcount.
    month = F.greatest(C.utc_month("at"), F.add_months(first, -1))
    before, after = F.col("before"), F.col("after")
    one = lambda condition: F.when(condition, F.lit(1)).otherwise(F.lit(0))
    moved = before.isNotNull() & after.isNotNull() & ~before["_g"].eqNullSafe(after["_g"])
    sides = F.array(F.struct(after["_g"].alias("_g"), one(before.isNull() & after.isNotNull()).alias("joiners"),
                             one(moved).alias("moved_in"), F.lit(0).alias("leavers"), F.lit(0).alias("moved_out")),
                    F.struct(before["_g"].alias("_g"), F.lit(0).alias("joiners"), F.lit(0).alias("moved_in"),
                             one(after.isNull() & before.isNotNull()).alias("leavers"), one(moved).alias("moved_out")))
    figures = ["joiners", "moved_in", "leavers", "moved_out"]
    counted = (moves.select(month.alias("month"), F.inline(sides))
               .filter(F.col("joiners") + F.col("moved_in") + F.col("leavers") + F.col("moved_out") > 0)
               .groupBy("_g", "month").agg(*[F.sum(f).alias(f) for f in figures]))
    months = F.explode(F.sequence(first, F.trunc(F.lit(end).cast("date"), "month"), F.expr("interval 1 month")))
    empty = counted.select("_g").distinct().select("_g", months.alias("month"), *[F.lit(0).cast("long").alias(f) for f in figures])
    full = counted.unionByName(empty).groupBy("_g", "month").agg(*[F.sum(f).alias(f) for f in figures])
    net = F.col("joiners") + F.col("moved_in") - F.col("leavers") - F.col("moved_out")
    closing = F.sum(net).over(Window.partitionBy("_g").orderBy("month"))
    rows = full.withColumn("closing", closing).withColumn("opening", F.col("closing") - net)
    return rows.filter((F.col("month") >= first) & (F.col("month") <= F.lit(end).cast("date"))
                       & (F.greatest("opening", "closing", *figures) > 0)) \
        .select("month", F.col("_g").alias("group"), "opening", *figures, "closing")


def lifecycle_events(history: DataFrame, key: str, attrs: dict[str, Column]) -> DataFrame:
    """Starts, returns, ends and attribute changes of one history as events.

    ``attrs`` maps each tracked attribute to its text.  A start is the key's
    first version; a later version that follows none directly is a return.
    Attribute, old and new value are NULL in all rows but changes.  The
    transitions are used three times and written once, so the history is built once.
    """
    moves = materialize(transitions(history.select(key, "valid_from", "valid_to", *[c.alias(a) for a, c in attrs.items()]),
                                    key, list(attrs)), history.sparkSession, "transitions")
    before, after = F.col("before"), F.col("after")
    firsts = moves.filter(before.isNull()).groupBy(key).agg(F.min("at").alias("_first"))
    plain = moves.filter(before.isNull() | after.isNull()).join(firsts, key).select(
        key, F.col("at").alias("event_ts"),
        F.when(after.isNull(), F.lit("ended")).when(F.col("at") == F.col("_first"), F.lit("started"))
        .otherwise(F.lit("returned")).alias("event_type"),
        *[F.lit(None).cast("string").alias(c) for c in ("attribute", "old_value", "new_value")])
    changes = F.filter(F.array(*[F.when(~before[a].eqNullSafe(after[a]), F.struct(
        F.lit(a).alias("attribute"), before[a].alias("old_value"), after[a].alias("new_value"))) for a in attrs]),
        lambda change: change.isNotNull())
    changed = moves.filter(before.isNotNull() & after.isNotNull()).select(
        key, F.col("at").alias("event_ts"), F.lit("changed").alias("event_type"), F.inline(changes))
    return plain.unionByName(changed)


def unified_history(left: DataFrame, right: DataFrame, key: str, left_cols: list[str], right_cols: list[str],
                    skew: SkewPolicy = SkewPolicy()) -> DataFrame:
    """One timeline per key from two histories, cut at every version boundary of either.

    Segments run between consecutive distinct boundaries (the last one is
    open); each takes the version of each history valid at its start.
    Segments where neither history is valid (gaps) are dropped; equal
    neighbours are not merged.
    """
    def bounds(h: DataFrame) -> DataFrame:
        ends = F.filter(F.array(F.col("valid_from"), F.col("valid_to")), lambda b: b.isNotNull())
        return h.select(key, F.explode(ends).alias("_b"))
    points = bounds(left).unionByName(bounds(right)).distinct()
    segs = next_row(points, [key], "_b", [F.col("_b")], F.col("_b"), skew).select(
        key, F.col("_b").alias("valid_from"), F.col("_next").alias("valid_to"))
    with_left = asof_attach(segs, left, key, "valid_from", left_cols, skew).withColumnRenamed("_v", "_e")
    both = asof_attach(with_left, right, key, "valid_from", right_cols, skew).withColumnRenamed("_v", "_p")
    kept = both.filter(F.col("_e").isNotNull() | F.col("_p").isNotNull())
    return kept.select(key, "valid_from", "valid_to", *[F.col(f"_e.{c}").alias(c) for c in left_cols],
                       *[F.col(f"_p.{c}").alias(c) for c in right_cols],
                       F.col("_e").isNotNull().alias("has_employee_version"),
                       F.col("_p").isNotNull().alias("has_position_version"))


def time_under(spans: DataFrame, versions: DataFrame, who: str, under: str, label: Column, start: datetime, end: datetime,
               skew: SkewPolicy = SkewPolicy()) -> DataFrame:
    """How long each ``who`` was assigned to each ``under``, by the label that ``under`` had at the time, in microseconds.

    Two histories with different keys meet here: ``spans`` has ``who``, ``under`` and an interval, ``versions`` has
    ``under`` and its own intervals, which don't overlap.  Time without a version has ``known`` false and no label.
    Overlapping versions are never paired.  A running total gives the time that ``under`` has had a label up to any
    instant, and each span takes the total at its end less that at its start, so one with very many spans and versions
    costs their sum, not their product.
    """
    lo, hi = C.ts_lit(start), C.ts_lit(end)

    def clipped(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"_from": F.greatest("valid_from", lo), "_to": F.least(F.coalesce("valid_to", hi), hi)})
        return rows.filter("_from < _to")
    since = lambda at: F.unix_micros(at) - F.unix_micros(lo)
    # Both sides and their points are used several times and written once, so no history is built again.
    once = lambda rows: materialize(rows, spans.sparkSession, "time-under")
    spans = once(clipped(spans.filter(F.col(under).isNotNull())).select(who, under, "_from", "_to"))
    held = once(clipped(versions.withColumn("_label", label)).select(under, "_label", "_from", "_to")
                .join(spans.select(under).distinct(), under, "left_semi"))
    none = F.lit(0).cast("long")
    point = lambda at, sign, opened, done: F.struct(F.col(at).alias("_at"), F.lit(sign).alias("_sign"), F.lit(opened).alias("_opened"),
                                                    done.alias("_done"))
    marks = held.select(F.lit(None).cast(spans.schema[who].dataType).alias(who), under, "_label", F.inline(F.array(
        point("_from", 0, 1, -since("_from")), point("_to", 0, -1, since("_to")))))
    asked = spans.join(held.select(under, "_label").distinct(), under).select(who, under, "_label", F.inline(F.array(
        point("_from", -1, 0, none), point("_to", 1, 0, none))))
    totals = running_sums(once(marks.unionByName(asked)), [under, "_label"], "_at", [F.col("_at"), F.col("_sign"), F.col("_opened"), F.col(who)],
                          {"_open": F.col("_opened"), "_total": F.col("_done")}, skew)
    so_far = F.col("_total") + F.col("_open") * since("_at")
    known = (totals.filter("_sign != 0").groupBy(who, under, "_label").agg(F.sum(F.col("_sign") * so_far).alias("micros"))
             .filter("micros > 0").select(who, under, F.lit(True).alias("known"), F.col("_label").alias("label"), "micros"))
    spent = spans.select(who, under, (F.unix_micros("_to") - F.unix_micros("_from")).alias("micros"))
    rest = (spent.unionByName(known.select(who, under, (-F.col("micros")).alias("micros"))).groupBy(who, under)
            .agg(F.sum("micros").alias("micros")).filter("micros > 0"))
    return known.unionByName(rest.select(who, under, F.lit(False).alias("known"),
                                         F.lit(None).cast(known.schema["label"].dataType).alias("label"), "micros"))


def bitemporal(then_history: DataFrame, now_history: DataFrame, key: str, cols: list[str],
               valid_at: datetime) -> DataFrame:
    """State valid at ``valid_at`` as known then and as known now, with a restatement flag."""
    valid = C.valid_at("valid_from", "valid_to", C.ts_lit(valid_at))
    then = then_history.filter(valid).select(key, *[F.col(c).alias(f"then_{c}") for c in cols], F.lit(True).alias("_t"))
    now = now_history.filter(valid).select(key, *[F.col(c).alias(f"now_{c}") for c in cols], F.lit(True).alias("_n"))
    both = then.join(now, key, "full")
    differs = C.differs([F.col(f"then_{c}") for c in cols], [F.col(f"now_{c}") for c in cols])
    restated = F.col("_t").isNull() | F.col("_n").isNull() | differs
    return both.select(key, *[F.col(f"then_{c}") for c in cols], *[F.col(f"now_{c}") for c in cols],
                       restated.alias("restated"))
