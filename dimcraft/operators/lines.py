"""Reporting lines: every employee's way to the top, and everyone below each manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcraft.sources.store import materialize


def _climb(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow each line (``id`` to ``up``, NULL at its end) by doubling the step each round.

    After k rounds a row holds its ancestor 2^k steps up (``up``), the furthest one known (``top``, at
    ``levels`` steps), the least id among the first 2^k people of its line, and how many people, itself
    included, are fewer than 2^k steps below it.  So a line of n people takes log2(n) rounds.  Returns all
    rows and those whose line never ends, once they have climbed into their loop.
    """
    spark = people.sparkSession
    state = materialize(people.select(
        "id", "up", F.coalesce("up", "id").alias("top"), F.col("up").isNotNull().cast("int").alias("levels"),
        F.col("id").alias("least"), F.lit(1).cast("long").alias("below")), spark, "lines")
    steps, before = 1, None
    while True:
        climbing = state.filter(F.col("up").isNotNull())
        left = climbing.count()
        # Lines that end drop out in every round; when none does, the rest are loops and what leads into them.
        if left == 0 or (left == before and steps >= left):
            return state, climbing
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("top").alias("_top"),
                             F.col("levels").alias("_levels"), F.col("least").alias("_least"))
        under = climbing.groupBy(F.col("up").alias("id")).agg(F.sum("below").alias("_below"))
        state = materialize(state.join(above, "up", "left").join(under, "id", "left").select(
            "id", F.col("_up").alias("up"), F.coalesce("_top", "top").alias("top"),
            (F.col("levels") + F.coalesce("_levels", F.lit(0))).alias("levels"), F.least("least", "_least").alias("least"),
            (F.col("below") + F.coalesce("_below", F.lit(0))).alias("below")), spark, "lines")
        steps, before = steps * 2, left


def reporting_lines(staff: DataFrame, key: str, manager: str) -> DataFrame:
    """One row per member of ``staff`` (unique, non-NULL ``key``) with the end of their line and their reports.

    ``line_status`` is 'complete' when the line ends at someone without a manager, 'broken' when it ends at
    someone whose manager is not in ``staff``, and 'loop' when it comes back to someone (one's own manager
    included); a loop has no top.  ``all_reports`` counts everyone else whose line passes through.
    """
    people = staff.select(F.col(key).alias("id"), F.col(manager).alias("manager"))
    known = people.select(F.col("id").alias("up"))
    linked = people.join(known, people["manager"] == known["up"], "left")
    state, endless = _climb(linked)

    # Cut each loop at its members, count what hangs below each, and give every member the loop's total.
    loops = endless.select(F.col("up").alias("id")).distinct()
    members = materialize(endless.join(loops, "id", "left_semi").select("id", F.col("least").alias("loop")),
                          staff.sparkSession, "loop-members")
    cut = (linked.join(endless.select("id"), "id", "left_semi").join(members, "id", "left")
           .select("id", F.when(F.col("loop").isNull(), F.col("up")).alias("up")))
    hanging = _climb(cut)[0].select("id", "below").join(members, "id", "left")
    whole = hanging.filter("loop is not null").groupBy("loop").agg(F.sum("below").alias("_whole"))
    looped = hanging.join(whole, "loop", "left").select("id", F.coalesce("_whole", "below").alias("_looped"))

    direct = (people.filter(F.col("manager") != F.col("id")).groupBy(F.col("manager").alias("id"))
              .agg(F.count(F.lit(1)).alias("_direct")))
    ends = people.select(F.col("id").alias("top"), F.col("manager").isNotNull().alias("_broken"))
    loop = F.col("_looped").isNotNull()
    return (people.join(state.select("id", "top", "levels", "below"), "id").join(looped, "id", "left")
            .join(direct, "id", "left").join(ends, "top", "left")
            .select(F.col("id").alias(key), F.col("manager").alias(manager),
                    F.when(loop, F.lit("loop")).when(F.col("_broken"), F.lit("broken")).otherwise(F.lit("complete"))
                    .alias("line_status"),
                    F.when(~loop, F.col("top")).alias("top_id"), F.when(~loop, F.col("levels")).alias("levels_up"),
                    F.coalesce("_direct", F.lit(0)).cast("long").alias("direct_reports"),
                    (F.coalesce("_looped", "below") - 1).alias("all_reports")))
