"""How far the sources of each language differ in the terms they use.

Every source gets a smoothed share of each term that its language keeps, in billionths and whole numbers, so results
don't depend on the order of additions.  Two reports come from the shares: how far each source is from each other one,
and the terms that a source uses more than its language does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.llm.common import stored
from dimcraft.llm.term_counts import term_counts

#: Documents of a language that a term must stand in to be kept.
LEAST_DOCUMENTS = 3
#: Ranks of a source's terms that are reported.
TERM_RANKS = 200
#: Cells of the table of terms and sources that a task compares at once.
CELLS = 1 << 20


def share(count: Column, total: Column, kept: Column) -> Column:
    """1 + a term's smoothed share in billionths, rounded down; whole-number arithmetic throughout."""
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(28,0)") * F.lit(1_000_000_000), total + kept)


def distance(p: Column, q: Column) -> Column:
    """(p - q)^2 / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source that occurs in a language.

    Part ``pair``: ``item`` is each other source of the language and ``value`` the sum of the distances of all kept terms.
    Part ``term``: ``item`` is a term that the source uses more than its language, for the first ``TERM_RANKS`` ranks.
    Null language, source and text count as empty.  A source without terms is compared like any other; a language without
    kept terms has values of zero.  The sources of a language are held in each task: the pairs, and so the result, have
    their number squared.
    """
    docs = docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    counts = stored(term_counts(docs, ["lang", "source"]), "terms")
    known = (counts.groupBy("lang", "term").agg(F.sum("occurrences").alias("all_occurrences"), F.sum("documents").alias("documents"))
             .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))
    kept = stored(counts.join(known, ["lang", "term"]).select("lang", "source", "term", "occurrences", "all_occurrences"), "kept")
    languages = known.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_occurrences").alias("all_total"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    zero = F.lit(0).cast("long")
    groups = stored(groups.join(kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total")), ["lang", "source"], "left")
                    .join(languages, "lang", "left").select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "kept", "all_total")]),
                    "sources")
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("occurrences"), F.col("total"), F.col("kept")))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")))

    q = share(F.col("all_occurrences"), F.col("all_total"), F.col("kept"))
    own = shares.withColumn("q", q).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item")
             .join(_distances(shares, groups), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", zero).alias("value")))
    return ranked(pairs).unionByName(ranked(own).where(F.col("rank") <= TERM_RANKS))


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed distance of each source from each other one over all terms of their language that any source uses."""
    sources: dict[str, dict[str, int]] = {}
    unseen: dict[str, list[int]] = {}
    for row in groups.where("kept > 0").select("lang", "source", share(F.lit(0), F.col("total"), F.col("kept")).alias("p")).toLocalIterator():
        of = sources.setdefault(row["lang"], {})
        of[row["source"]] = len(of)
        unseen.setdefault(row["lang"], []).append(row["p"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                of, base = sources[lang], np.array(unseen[lang])
                total = sums.setdefault(lang, np.zeros((len(base), len(base)), dtype=np.int64))
                uses = batch.filter(pa.compute.equal(batch.column(0), lang)).column(1).to_pylist()
                step = max(1, CELLS // len(base))
                for at in range(0, len(uses), step):
                    table = np.tile(base, (len(uses[at:at + step]), 1))
                    for row, found in zip(table, uses[at:at + step], strict=True):
                        for use in found:
                            row[of[use["source"]]] = use["p"]
                    for number in range(len(base)):
                        apart = table[:, number, None] - table
                        total[number] += (apart * apart // table).sum(axis=0)
        for lang, total in sums.items():
            names = list(sources[lang])
            for name, row in zip(names, total, strict=True):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [name] * len(names), "item": names, "value": row})

    uses = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("uses")).select("lang", "uses")
    return (uses.mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
