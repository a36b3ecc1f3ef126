"""Split hot keys into time segments so per-key windows stay parallel.

Window functions partitioned by a business key sort all of that key's rows in
one task; adaptive execution does not split windows.  When one key holds a
large share of the log, that task dominates the job.  Here keys with more
than ``SkewPolicy.hot_key_rows`` events get a segment number,
floor(source time / segment width); operators window over (key, segment)
and use small per-segment summaries to carry state across segment edges, so
the result equals a window over the whole key.  Ordinary keys are windowed by
key alone.

The hot-key list is found with one small action (it has at most
total_rows / hot_key_rows entries), which also counts the rows.  Without hot keys the operators plan as
plain per-key windows.  With hot keys, cold keys still take the plain path
and only the hot keys take the segmented one, whose phases write their input
to the checkpoint folder once instead of recomputing it for each summary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.sources.store import materialize
from dimcraft.spec import CdcSpec, SkewPolicy

SEG = "_seg"


def counted(skew: SkewPolicy, keys: list[str], *logs: DataFrame) -> SkewPolicy:
    """The policy with the hot keys (at most total_rows / hot_key_rows) and the number of rows of all logs together.

    What is derived from the logs never has more rows of a key than they have, so several steps can share one count of the
    logs' key columns instead of each counting its own input, which would compute that input twice.
    """
    rows = reduce(DataFrame.unionByName, [log.select(*keys) for log in logs])
    of_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = F.collect_list(F.when(F.col("_n") > skew.hot_key_rows, F.struct(*keys)))
    total, found = of_key.agg(F.coalesce(F.sum("_n"), F.lit(0)), hot).first()
    return replace(skew, hot=tuple(map(tuple, found)), rows=total)


def by_heat(events: DataFrame, spec: CdcSpec, build: Callable[[DataFrame, bool, CdcSpec], DataFrame]) -> DataFrame:
    """``build(events, segmented, spec)`` for cold keys, plus the segmented build for hot keys; ``spec`` comes with their count."""
    keys = list(spec.keys)
    if spec.skew.hot is None:
        spec = spec.with_skew(counted(spec.skew, keys, events))
    if not spec.skew.hot:
        return build(events, False, spec)
    hot = events.sparkSession.createDataFrame(spec.skew.hot, events.select(*keys).schema)
    cold = build(events.join(F.broadcast(hot), keys, "left_anti"), False, spec)
    warm = build(events.join(F.broadcast(hot), keys, "left_semi"), True, spec)
    return cold.unionByName(warm)


def dealt(df: DataFrame, skew: SkewPolicy, *columns: str) -> DataFrame:
    """Hash-partitioned by the columns; a log too long for the usual tasks gets more of them."""
    if skew.rows <= skew.task_rows * df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*columns)
    return df.repartition(-(-skew.rows // skew.task_rows), *columns)


def assign_segments(events: DataFrame, spec: CdcSpec, segmented: bool) -> DataFrame:
    """Hash-partitions by key, or for hot keys adds ``_seg`` (source-time segment) and partitions by both.

    Every later aggregate and window of the operator groups by a superset of
    these columns, so this is the operator's only shuffle of the events.
    """
    keys = list(spec.keys)
    if not segmented:
        return dealt(events, spec.skew, *keys)
    width = F.lit(spec.skew.segment_seconds * 1_000_000)
    seg = F.floor(F.unix_micros(F.col(spec.source_ts)) / width).cast("long")
    return dealt(events.withColumn(SEG, seg), spec.skew, *keys, SEG)


def parts(spec: CdcSpec, segmented: bool) -> list[str]:
    """The columns a window partitions by: the keys, plus the segment for hot keys."""
    return [*spec.keys, SEG] if segmented else list(spec.keys)


def pinned(df: DataFrame, segmented: bool, name: str) -> DataFrame:
    """In the segmented path, write ``df`` once so that its two uses do not recompute it."""
    return materialize(df, df.sparkSession, name) if segmented else df


def seg_window(spec: CdcSpec, segmented: bool) -> Window:
    return Window.partitionBy(*parts(spec, segmented))


def ordered_struct(order: list[Column], **values: Column) -> Column:
    """A struct whose natural ordering follows ``order``; extra fields ride along."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [v.alias(name) for name, v in values.items()]
    return F.struct(*fields)


def forward_fill(df: DataFrame, spec: CdcSpec, order: list[Column], segmented: bool) -> DataFrame:
    """Each attribute becomes its last non-NULL value so far per key in ``order``.

    Leading NULLs stay NULL.  In the segmented path ``df`` carries ``_seg``.
    """
    keys, attrs = list(spec.keys), list(spec.attrs)
    df = pinned(df, segmented, "fill")
    running = seg_window(spec, segmented).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select(*[c for c in df.columns if c not in attrs],
                      *[F.last(a, ignorenulls=True).over(running).alias(a) for a in attrs])
    if not segmented:
        return local.select(*df.columns)
    # Last non-NULL value of each attribute per segment ...
    seg_last = (df.groupBy(*keys, SEG)
                .agg(*[F.max(F.when(F.col(a).isNotNull(), ordered_struct(order, v=F.col(a))))
                       .getField("v").alias(f"_last_{a}") for a in attrs]))
    # ... carried into the later segments of the same key.
    earlier = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_last.select(*keys, SEG, *[F.last(f"_last_{a}", ignorenulls=True).over(earlier)
                                          .alias(f"_carry_{a}") for a in attrs])
    joined = local.join(carry, [*keys, SEG], "left")
    return joined.select(*[c for c in df.columns if c not in attrs],
                         *[F.coalesce(F.col(a), F.col(f"_carry_{a}")).alias(a) for a in attrs]).select(*df.columns)


def previous_row(df: DataFrame, keys: list[str], time_col: str, order: list[Column], value: Column,
                 skew: SkewPolicy) -> DataFrame:
    """Adds ``_prev``: ``value`` of the previous row of the same key in ``order`` (NULL for the first).

    ``order`` must start with ``time_col`` and be total.  Hot keys are cut into
    segments of ``time_col``; the first row of a segment takes the last row of
    the key's previous non-empty segment from a per-segment summary.
    """
    spec = CdcSpec(keys=tuple(keys), attrs=(), source_ts=time_col, ingest_ts=time_col, skew=skew)
    cols = df.columns

    def build(d: DataFrame, segmented: bool, spec: CdcSpec) -> DataFrame:
        d = pinned(assign_segments(d, spec, segmented), segmented, "previous")
        w = seg_window(spec, segmented).orderBy(*order)
        local = d.withColumn("_prev", F.lag(value, 1).over(w))
        if not segmented:
            return local.select(*cols, "_prev")
        local = local.withColumn("_rn", F.row_number().over(w))
        last = d.groupBy(*keys, SEG).agg(F.max(ordered_struct(order, v=value)).getField("v").alias("_last"))
        handoff = last.select(*keys, SEG, F.lag("_last", 1).over(Window.partitionBy(*keys).orderBy(SEG))
                              .alias("_prev_seg"))
        joined = local.join(handoff, [*keys, SEG], "left")
        prev = F.when(F.col("_rn") == 1, F.col("_prev_seg")).otherwise(F.col("_prev"))
        return joined.select(*cols, prev.alias("_prev"))
    return by_heat(df, spec, build)


def next_row(df: DataFrame, keys: list[str], time_col: str, order: list[Column], value: Column,
             skew: SkewPolicy) -> DataFrame:
    """Adds ``_next``: ``value`` of the next row of the same key in ``order`` (NULL for the last).

    The mirror of ``previous_row``: the last row of a hot key's segment takes
    the first row of the key's next non-empty segment.
    """
    spec = CdcSpec(keys=tuple(keys), attrs=(), source_ts=time_col, ingest_ts=time_col, skew=skew)
    cols = df.columns

    def build(d: DataFrame, segmented: bool, spec: CdcSpec) -> DataFrame:
        d = pinned(assign_segments(d, spec, segmented), segmented, "next")
        w = seg_window(spec, segmented).orderBy(*order)
        local = d.withColumn("_next", F.lead(value, 1).over(w))
        if not segmented:
            return local.select(*cols, "_next")
        local = local.withColumn("_rn_desc", F.row_number().over(seg_window(spec, segmented)
                                                                  .orderBy(*[c.desc() for c in order])))
        first = d.groupBy(*keys, SEG).agg(F.min(ordered_struct(order, v=value)).getField("v").alias("_first"))
        handoff = first.select(*keys, SEG, F.lead("_first", 1).over(Window.partitionBy(*keys).orderBy(SEG))
                               .alias("_next_seg"))
        joined = local.join(handoff, [*keys, SEG], "left")
        nxt = F.when(F.col("_rn_desc") == 1, F.col("_next_seg")).otherwise(F.col("_next"))
        return joined.select(*cols, nxt.alias("_next"))
    return by_heat(df, spec, build)


def running_sums(df: DataFrame, keys: list[str], time_col: str, order: list[Column], sums: dict[str, Column],
                 skew: SkewPolicy) -> DataFrame:
    """Adds for each of ``sums`` its total over the rows of the same key up to and including this
    one (in ``order``).  Hot keys add the totals of their earlier segments."""
    spec = CdcSpec(keys=tuple(keys), attrs=(), source_ts=time_col, ingest_ts=time_col, skew=skew)
    cols = df.columns

    def build(d: DataFrame, segmented: bool, spec: CdcSpec) -> DataFrame:
        d = pinned(assign_segments(d, spec, segmented), segmented, "running")
        w = seg_window(spec, segmented).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = d.select("*", *[F.sum(c).over(w).alias(name) for name, c in sums.items()])
        if not segmented:
            return local.select(*cols, *sums)
        per_seg = d.groupBy(*keys, SEG).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
        earlier = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_seg.select(*keys, SEG, *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in sums])
        joined = local.join(offsets, [*keys, SEG], "left")
        return joined.select(*cols, *[(F.col(name) + F.coalesce(F.col(f"_before_{name}"), F.lit(0))).alias(name)
                                      for name in sums])
    return by_heat(df, spec, build)


def running_count(df: DataFrame, keys: list[str], time_col: str, order: list[Column], counted: Column,
                  skew: SkewPolicy) -> DataFrame:
    """Adds ``_running``: how many rows of the same key up to and including this one satisfy ``counted``."""
    return running_sums(df, keys, time_col, order, {"_running": F.when(counted, F.lit(1)).otherwise(F.lit(0))}, skew)
