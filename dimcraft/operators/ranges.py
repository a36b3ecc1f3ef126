"""Find where two tables differ by a tree of checksums over key ranges.

Each side sums up its rows per range of keys, at several widths.  Ranges are compared from the widest down, and only the
parts of those that disagree are looked at.  Single rows are compared only in the narrowest ranges that disagree, so two
tables that agree nearly everywhere exchange little more than their checksums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.sources.store import materialize

#: Widths of the key ranges, widest first.
WIDTHS = (1_000_000, 10_000, 100)


def range_no(key: str, width: int) -> Column:
    """The key divided by the width, rounded down, in whole-number arithmetic."""
    return F.call_function("div", F.col(key) - F.pmod(F.col(key), F.lit(width)), F.lit(width))


def range_digests(rows: DataFrame, key: str, cols: list[str], widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """``width``, ``range_no``, ``rows`` and ``checksum`` of every range of whole-number keys that holds rows.

    The rows are read once, for the narrowest ranges; each wider range adds up the ranges it consists of, so every width
    must be a multiple of the next.
    """
    checksum = F.sum(C.row_checksum([key, *cols]).cast("decimal(38,0)"))
    found = rows.groupBy(range_no(key, widths[-1]).alias("range_no")).agg(F.count(F.lit(1)).alias("rows"), checksum.alias("checksum"))
    levels = [found]
    for wide, narrow in zip(widths[-2::-1], widths[:0:-1], strict=True):
        found = (found.groupBy(range_no("range_no", wide // narrow).alias("range_no"))
                 .agg(F.sum("rows").alias("rows"), F.sum("checksum").cast("decimal(38,0)").alias("checksum")))
        levels.append(found)
    return reduce(DataFrame.unionByName, [level.withColumn("width", F.lit(width).cast("long"))
                                          for level, width in zip(levels, reversed(widths), strict=True)])


def differing_ranges(left: DataFrame, right: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """``range_no`` of the narrowest ranges whose digests disagree, opening only wider ranges that disagree."""
    found = None
    for place, width in enumerate(widths):
        sides = []
        for side in (left, right):
            side = side.filter(F.col("width") == width)
            if found is not None:
                wider = range_no("range_no", widths[place - 1] // width)
                side = side.withColumn("_wider", wider).join(found.withColumnRenamed("range_no", "_wider"), "_wider", "left_semi")
            sides.append(side.select("range_no", F.struct("rows", "checksum").alias("digest")))
        l, r = sides[0].withColumnRenamed("digest", "_l"), sides[1].withColumnRenamed("digest", "_r")
        found = l.join(r, "range_no", "full").filter(~F.col("_l").eqNullSafe(F.col("_r"))).select("range_no")
    return found


def in_ranges(rows: DataFrame, key: str, ranges: DataFrame, width: int = WIDTHS[-1]) -> DataFrame:
    """The rows whose key lies in one of the ranges."""
    return rows.withColumn("_range", range_no(key, width)).join(ranges.withColumnRenamed("range_no", "_range"), "_range", "left_semi") \
        .drop("_range")


def ranges_with(issues: DataFrame, key: str, left: DataFrame, right: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """``width``, ``range_no``, ``left_rows`` and ``right_rows`` of every range that holds a key of ``issues``, single keys included.

    ``issues`` has ``key``, ``in_left`` and ``in_right``; ``left`` and ``right`` are digests.
    """
    issues = materialize(issues, issues.sparkSession, "range-issues")
    one = lambda side: F.col(side).cast("long")
    out = issues.select(F.lit(1).cast("long").alias("width"), F.col(key).alias("range_no"), one("in_left").alias("left_rows"),
                        one("in_right").alias("right_rows"))
    wide = reduce(DataFrame.unionByName, [issues.select(F.lit(w).cast("long").alias("width"), range_no(key, w).alias("range_no"))
                                          for w in widths]).distinct()
    counts = lambda side, name: side.select("width", "range_no", F.col("rows").alias(name))
    both = wide.join(counts(left, "left_rows"), ["width", "range_no"], "left").join(counts(right, "right_rows"), ["width", "range_no"], "left")
    return out.unionByName(both.na.fill(0, ["left_rows", "right_rows"]))
