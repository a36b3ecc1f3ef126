"""Triage over a warehouse query log: slow-query and cost-spike ranking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators.quantiles import exact_quantile
from dimcraft.operators.segments import running_sums
from dimcraft.spec import SkewPolicy


def _windows(ts: str, as_of: datetime, recent_days: int, baseline_days: int):
    at = C.ts_lit(as_of)
    start_recent = F.timestamp_add("DAY", F.lit(-recent_days), at)
    start_base = F.timestamp_add("DAY", F.lit(-(recent_days + baseline_days)), at)
    recent = (F.col(ts) >= start_recent) & (F.col(ts) < at)
    base = (F.col(ts) >= start_base) & (F.col(ts) < start_recent)
    return recent, base


def slowdown_triage(log: DataFrame, by: str, measure: str, ts: str, as_of: datetime, recent_days: int = 7,
                    baseline_days: int = 28, growth_limit: float = 2.0) -> DataFrame:
    """Groups whose median ``measure`` grew between the baseline and the recent window, and new groups.

    Medians are exact (rank ceil(n/2)), and a tag with most of the log's queries is spread over many tasks.
    """
    recent, base = _windows(ts, as_of, recent_days, baseline_days)
    rows = log.filter(recent | base).select(by, measure, recent.alias("_recent"))
    medians = exact_quantile(rows, [by, "_recent"], measure, 0.5)

    def of(column: str, is_recent: bool) -> Column:
        return F.max(F.when(F.col("_recent") == is_recent, F.col(column)))

    agg = (medians.groupBy(by)
           .agg(of("n", True).alias("recent_count"), of("quantile", True).cast("long").alias("recent_p50_ms"),
                F.coalesce(of("n", False), F.lit(0)).alias("baseline_count"),
                of("quantile", False).cast("long").alias("baseline_p50_ms"))
           .filter(F.col("recent_count") > 0))
    growth = F.try_divide(F.col("recent_p50_ms").cast("double"), F.col("baseline_p50_ms"))
    is_new = F.col("baseline_count") == 0
    return agg.select(by, "recent_count", "recent_p50_ms", "baseline_count", "baseline_p50_ms",
                      growth.alias("growth"), is_new.alias("is_new"),
                      (is_new | F.coalesce(growth >= growth_limit, F.lit(False))).alias("regressed"))


def cost_spike_triage(log: DataFrame, by: list[str], measure: str, ts: str, as_of: datetime, n: int = 10,
                      recent_days: int = 7, baseline_weeks: int = 4) -> DataFrame:
    """The ``n`` groups whose recent weekly ``measure`` most exceeds their usual weekly level."""
    recent, base = _windows(ts, as_of, recent_days, baseline_weeks * 7)
    agg = (log.filter(recent | base).groupBy(*by)
           .agg(F.coalesce(F.sum(F.when(recent, F.col(measure))), F.lit(0.0)).alias("recent_credits"),
                (F.coalesce(F.sum(F.when(base, F.col(measure))), F.lit(0.0)) / baseline_weeks)
                .alias("baseline_weekly_credits")))
    scored = agg.withColumn("excess", F.col("recent_credits") - F.col("baseline_weekly_credits"))
    order = [F.col("excess").desc(), *[F.col(c).asc_nulls_last() for c in by]]
    top = scored.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *by,
                      "recent_credits", "baseline_weekly_credits", "excess")


def run_monitor(runs: DataFrame, by: str, days: int = 7, skew: SkewPolicy = SkewPolicy()) -> DataFrame:
    """Each run with its scan against the usual scan of its group, and how many runs of the group overlap it.

    The usual scan is the mean over successful runs that started in the ``days`` before.  A run lasts
    from its start until ``elapsed_ms`` later, end exclusive; one of 0 ms overlaps nothing.  Runs are
    never paired: one sweep over starts and ends keeps running totals, and every run reads them at its
    start, at its end and at the beginning of its comparison window.  Scans without a size do not count.
    """
    start, lasts = F.unix_micros("start_time"), F.col("elapsed_ms") > 0
    end = start + F.col("elapsed_ms") * 1000
    usable = F.when(F.col("status") == "SUCCESS", F.col("bytes_scanned"))

    def point(at: Column, rank: int, kind: str) -> Column:
        return F.struct(F.timestamp_micros(at).alias("_at"), F.lit(rank).alias("_rank"), F.lit(kind).alias("_kind"))
    # At one instant runs end first, then the totals are read, then runs start.
    points = F.array(point(end, 0, "end"), point(start, 1, "at_start"), point(end, 1, "at_end"),
                     point(start - days * C.MICROS_PER_DAY, 1, "at_window"), point(start, 2, "start"))
    swept = runs.select("query_id", by, lasts.alias("_lasts"), usable.alias("_bytes"), F.inline(points))
    starts = F.col("_kind") == "start"
    one = lambda condition: F.when(condition, F.lit(1)).otherwise(F.lit(0))
    totals = running_sums(swept, [by], "_at", [F.col("_at"), F.col("_rank"), F.col("_kind"), F.col("query_id")], {
        "_started": one(starts & F.col("_lasts")), "_ended": one((F.col("_kind") == "end") & F.col("_lasts")),
        "_scans": one(starts & F.col("_bytes").isNotNull()),
        "_scanned": F.when(starts & F.col("_bytes").isNotNull(), F.col("_bytes")).otherwise(F.lit(0)).cast("decimal(28,0)"),
    }, skew)
    read = lambda kind, total: F.max(F.when(F.col("_kind") == kind, F.col(total)))
    figures = totals.groupBy("query_id").agg(
        (read("at_start", "_scanned") - read("at_window", "_scanned")).cast("double").alias("_sum"),
        (read("at_start", "_scans") - read("at_window", "_scans")).alias("_n"),
        (read("at_end", "_started") - read("at_start", "_ended") - 1).alias("_others"))
    usual = F.try_divide("_sum", "_n")
    return runs.join(figures, "query_id").select(
        "query_id", by, "start_time", "bytes_scanned", usual.alias("usual_bytes"),
        F.try_divide(F.col("bytes_scanned").cast("double"), usual).alias("scan_growth"),
        F.when(lasts, F.col("_others")).otherwise(F.lit(0)).cast("long").alias("overlapping_runs"))


def hourly_load(log: DataFrame, by: str, refresh: Column) -> DataFrame:
    """How busy each ``by`` was in each UTC hour in which a query ran, how many ran at once, and how long refreshes had company.

    A query runs from ``start_time`` until ``elapsed_ms`` later, end exclusive, and counts in every hour it reaches.  Only
    the instants at which something starts or ends are kept, with the net change of running queries, so queries are never
    paired.  ``refresh`` tells which queries are refreshes.
    """
    start = F.unix_micros("start_time")
    runs = log.filter("elapsed_ms > 0").select(by, start.alias("_from"), (start + F.col("elapsed_ms") * 1000).alias("_to"),
                                               F.coalesce(refresh, F.lit(False)).cast("int").alias("_refresh"))
    hour = lambda at: F.floor(at / F.lit(C.MICROS_PER_HOUR))
    hours = runs.withColumn("_hour", F.explode(F.sequence(hour(F.col("_from")), hour(F.col("_to") - 1))))
    opens, ends = F.greatest("_from", F.col("_hour") * C.MICROS_PER_HOUR), F.least("_to", (F.col("_hour") + 1) * C.MICROS_PER_HOUR)
    change = lambda at, sign: F.struct(at.alias("_at"), F.lit(sign).alias("_all"), (F.col("_refresh") * sign).alias("_refreshes"))
    points = hours.select(by, "_hour", F.inline(F.array(change(opens, 1), change(ends, -1)))) \
        .groupBy(by, "_hour", "_at").agg(F.sum("_all").alias("_all"), F.sum("_refreshes").alias("_refreshes"))
    window = Window.partitionBy(by, "_hour").orderBy("_at")
    running = points.select(by, "_hour", (F.lead("_at").over(window) - F.col("_at")).alias("_lasts"),
                            F.sum("_all").over(window).alias("_all"), F.sum("_refreshes").over(window).alias("_refreshes"))
    seconds = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_lasts"))), F.lit(0)) / F.lit(1_000_000.0)
    return running.groupBy(by, "_hour").agg(
        seconds(F.col("_all") > 0).alias("busy_seconds"), F.max("_all").alias("peak_queries"),
        seconds((F.col("_refreshes") > 0) & (F.col("_all") > F.col("_refreshes"))).alias("contended_seconds")) \
        .select(by, F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"), "busy_seconds", "peak_queries", "contended_seconds")
