"""Find which columns identify a table's rows and which columns determine others, and where newer rows break these rules."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimcraft.operators.sketches import distinct_sketch
from dimcraft.sources.store import materialize

#: Share by which estimates of two equal counts may differ; several times the error of a sketch.
MARGIN = 0.05
RULE_SCHEMA = "rule string, columns array<string>, determined string"


def _values(columns: tuple[str, ...]) -> Column:
    """What rows must share to agree on the columns: 96 bits of hashes, NULL equal to NULL only."""
    nulls = F.concat_ws("", F.lit(""), *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    named = [F.col(c) for c in columns]
    return F.struct(F.xxhash64(*named, nulls).alias("a"), F.hash(nulls, *named).alias("b"))


def _exact(rows: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """How many distinct values each set of columns has, in one pass over the rows."""
    if not sets:
        return {}
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("set"), _values(columns).alias("value")) for i, columns in enumerate(sets)]))
    found = rows.select(each).distinct().groupBy("set").count().collect()
    return {columns: 0 for columns in sets} | {sets[row["set"]]: row["count"] for row in found}


def found_rules(rows: DataFrame, most: int = 3) -> list[tuple[str, tuple[str, ...], str | None]]:
    """Minimal rules ``(rule, columns, determined)`` that hold in distinct ``rows``, for sets of up to ``most`` columns.

    ``unique``: no two rows agree on the columns.  ``determines``: rows that agree on them agree on ``determined``.  Sets are
    searched by size, and those that follow from a smaller one are left out.  One pass of sketches rules out nearly all
    others; only sets whose estimates come close are counted exactly.
    """
    names = sorted(rows.columns)
    sets = [s for size in range(1, min(most + 1, len(names)) + 1) for s in combinations(names, size)]
    hashed = rows.select(*[_values(s)["a"].alias(f"s{i}") for i, s in enumerate(sets)])
    counted = hashed.agg(F.count(F.lit(1)), *[F.hll_sketch_estimate(distinct_sketch(f"s{i}")) for i in range(len(sets))]).first()
    total, about = counted[0], dict(zip(sets, counted[1:], strict=True)) | {(): min(counted[0], 1)}
    near = lambda more, less: more <= (1 + MARGIN) * less + 1
    with_one = lambda columns, other: tuple(sorted({*columns, other}))
    unique, determining, exact = [], {name: [] for name in names}, {(): min(total, 1)}
    for size in range(min(most, len(names)) + 1):
        level = [s for s in combinations(names, size) if not any(set(u) <= set(s) for u in unique)]
        pairs = [(s, name) for s in level for name in names
                 if name not in s and not any(set(d) <= set(s) for d in determining[name]) and near(about[with_one(s, name)], about[s])]
        needed = {s for s in level if near(total, about[s])} | {x for s, name in pairs for x in (s, with_one(s, name))}
        exact |= _exact(rows, sorted(needed - exact.keys()))
        new = [s for s in level if exact.get(s) == total]
        unique += new
        for s, name in pairs:
            if s not in new and exact[s] == exact[with_one(s, name)]:
                determining[name].append(s)
    return [("unique", s, None) for s in unique] + [("determines", s, name) for name in names for s in determining[name]]


def discovered(table: DataFrame, old: Column, most: int = 3) -> DataFrame:
    """``rule``, ``columns``, ``determined`` and ``breaches``: the rules that the ``old`` rows keep, and how many values break each.

    Identical rows count once.  A breach is a value of the columns that occurs in several rows (``unique``) or with several
    determined values, over all rows, old and new.
    """
    spark = table.sparkSession
    rows = materialize(table.distinct(), spark, "distinct-rows")
    rules = found_rules(rows.filter(old), most)
    if not rules:
        return spark.createDataFrame([], f"{RULE_SCHEMA}, breaches long")
    everything = tuple(sorted(rows.columns))
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("id"), _values(columns).alias("value"), _values((name,) if name else everything).alias("other"))
                              for i, (_, columns, name) in enumerate(rules)]))
    # Only whether a value has more than one other one counts, so the extremes will do and no group is collected.
    # Numbers, unlike structs, are aggregated without a sort.
    ends = [f(f"other.{c}").alias(f"{name}_{c}") for c in "ab" for name, f in (("low", F.min), ("high", F.max))]
    broken = (rows.select(each).groupBy("id", "value").agg(*ends).filter("low_a != high_a or low_b != high_b")
              .groupBy("id").agg(F.count(F.lit(1)).alias("breaches")))
    listed = spark.createDataFrame([(i, rule, list(columns), name) for i, (rule, columns, name) in enumerate(rules)], f"id int, {RULE_SCHEMA}")
    return listed.join(broken, "id", "left").select("rule", "columns", "determined", F.coalesce("breaches", F.lit(0)).cast("long").alias("breaches"))
