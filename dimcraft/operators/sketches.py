"""Distinct counts over any span of days from one small stored sketch per group and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import columns as C

#: Base-2 logarithm of a sketch's registers: a standard error below 1 %, and nearly exact counts up to about 1,500.
PRECISION = 14


def distinct_sketch(key: str) -> Column:
    """An aggregate that sums up which values of ``key`` occurred; sketches of different rows can be merged."""
    return F.hll_sketch_agg(key, F.lit(PRECISION))


def daily_sketches(events: DataFrame, by: str, ts: str, key: str) -> DataFrame:
    """``by``, ``day`` (UTC) and ``sketch``: which keys occurred, for every group and day with events."""
    return events.groupBy(F.col(by), C.utc_date(ts).alias("day")).agg(distinct_sketch(key).alias("sketch"))


def distinct_over_spans(sketches: DataFrame, by: str, spans: dict[str, int | None]) -> DataFrame:
    """Estimated distinct keys of each span that ends on a day, for every day, group, and all groups together (``by`` NULL).

    ``spans`` maps a column to its number of days, None meaning all days so far.  Days run from the first to the last one
    with events, days without any included.  A key that occurs on several days or in several groups counts once.  Only the
    sketches are read: a group has one row a day, so its window stays small however many events there were.
    """
    every = sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")).withColumn(by, F.lit(None).cast(sketches.schema[by].dataType))
    both = sketches.unionByName(every)
    first, last = (sketches.agg(f("day")).scalar() for f in (F.min, F.max))
    spine = both.select(by).distinct().select(by, F.explode(F.sequence(first, last)).alias("day"), F.lit(None).cast("binary").alias("sketch"))
    # An aggregate instead of a join, which would have to match the NULL group.
    days = both.unionByName(spine).groupBy(by, "day").agg(F.max("sketch").alias("sketch"))
    window = Window.partitionBy(by).orderBy("_day")
    days = days.withColumn("_day", F.unix_date("day"))

    def estimate(span: int | None) -> Column:
        union = F.hll_union_agg("sketch").over(window.rangeBetween(Window.unboundedPreceding if span is None else 1 - span, 0))
        return F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("double")
    return days.select("day", by, *[estimate(span).alias(name) for name, span in spans.items()])
