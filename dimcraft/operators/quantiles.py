"""Exact quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per doubling of a value; each spans less than 0.1 % of the values in it.
RANGES = 1000


def exact_quantile(rows: DataFrame, by: list[str], value: str, share: float) -> DataFrame:
    """``by``, ``n`` and ``quantile``: per group the smallest value that at least ``share`` of its values don't exceed.

    Equal values are counted first.  Totals of narrow value ranges then tell which range holds the wanted rank, and only
    that range is put in order, so no task holds all values of a group.  Null values don't count; a null in ``by`` is a
    group's own value.
    """
    # The logarithm grows with the value, so ranges keep the order of values.
    range_of = F.signum("_value") * F.floor(F.log2(F.abs("_value").cast("double") + 1) * RANGES)
    counts = (rows.where(F.col(value).isNotNull()).groupBy(F.struct(*by).alias("_group"), F.col(value).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", range_of.cast("long")))
    group = Window.partitionBy("_group")
    seen = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    ranges = (counts.groupBy("_group", "_range").agg(F.sum("_n").alias("_n"))
              .select("_group", "_range", "_n", F.sum("_n").over(group).alias("n"), seen.alias("_seen"))
              .withColumn("_rank", F.ceil(F.col("n") * share) - F.col("_seen") + F.col("_n"))
              .where("_rank between 1 and _n").select("_group", "_range", "n", "_rank"))
    seen = F.sum("_n").over(group.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0))
    return (counts.join(ranges, ["_group", "_range"]).withColumn("_seen", seen)
            .where("_rank between _seen - _n + 1 and _seen").select("_group.*", "n", F.col("_value").alias("quantile")))
