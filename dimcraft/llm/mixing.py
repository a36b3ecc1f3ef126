"""Mix the sources of a corpus to target weights.

Each source's words are packed into blocks of fixed length.  The mix is a series of output shards; every shard
draws how many of its slots go to each source, and single slots then change their source until all totals are as
planned.  A source's slots take its blocks in the order of a pseudorandom permutation, a new one for each pass over
the source.  Everything follows from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.llm.common import SPACE, free_name, running_total, stored

#: Words of a block.
BLOCK_WORDS = 128
#: Slots of an output shard.
SHARD_SLOTS = 1 << 14
#: Passes over a source at most.
PASSES = 3


def shares(sizes: dict[str | None, int], weights: dict[str | None, float], passes: int = PASSES) -> dict[str | None, float]:
    """Words each source should give: the total by weight, none above ``passes`` times its size.

    What a source can't give is shared among the others by weight, again and again until none is above.
    """
    target, open_, left = {}, {name for name, size in sizes.items() if size}, float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[name] for name in open_)
        full = {name for name in open_ if weights[name] * unit >= passes * sizes[name]}
        if not full:
            return {name: 0.0 for name in sizes} | target | {name: weights[name] * unit for name in open_}
        target |= {name: float(passes * sizes[name]) for name in full}
        left -= sum(passes * sizes[name] for name in full)
        open_ -= full
    return {name: 0.0 for name in sizes} | target


def cycled_weights(names: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    ordered = sorted(names, key=lambda name: (name is None, name or ""))
    return {name: float(at % 3 + 1) for at, name in enumerate(ordered)}


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The place of each index below ``size`` in a pseudorandom permutation chosen by ``seed``.

    A four-round Feistel network over the next even power of two, walked until it lands below ``size``.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    seed, size = seed.astype(np.uint64), size.astype(np.uint64)
    while len(open_):
        h, m = half[open_], mask[open_]
        left, right = out[open_] >> h, out[open_] & m
        for step in range(4):
            mixed = (right + seed[open_] + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[open_] = left << h | right
        open_ = open_[out[open_] >= size[open_]]
    return out.astype(np.int64)


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: the words of the whole text, 0 for null."""
    words = F.regexp_count(F.col("text"), F.lit(f"[^{SPACE}]+")).cast("long")
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0).cast("long")).alias("size"))


def plan(sizes: DataFrame, weights=cycled_weights, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """One row per source: ``source``, ``source_number``, ``source_size``, ``blocks``, ``target`` and ``slots`` (expected).

    The driver holds one row per source, of which a mix with weights has as many as people can weigh.  Joins with these rows
    name them as the side to broadcast: Spark can't tell how few they are and would send the documents to all tasks instead.
    """
    total = {row["source"]: row["size"] for row in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target = shares(total, weights(list(total)))
    ordered = sorted(total, key=lambda name: (name is None, name or ""))
    rows = [(name, at, total[name], blocks := math.ceil(total[name] / block_words), target[name],
             target[name] * blocks / total[name] if blocks else 0.0) for at, name in enumerate(ordered)]
    return sizes.sparkSession.createDataFrame(
        rows, "source string, source_number int, source_size long, blocks long, target double, slots double")


def _whole(expected: np.ndarray) -> np.ndarray:
    """The expected slots as whole numbers with the same total; those that are whole stay."""
    count = np.floor(expected * (1 + 1e-15) + 1e-9).astype(np.int64)
    left = max(0, int(round(expected.sum())) - count.sum())
    count[np.argsort(count - expected, kind="stable")[:left]] += 1
    return count


def _corrected(drawn: DataFrame, numbers: np.ndarray, planned: np.ndarray) -> DataFrame:
    """The drawn counts with as many slots for each source as planned; shards keep their size.

    The slots that a source has too many are taken evenly from all its slots and dealt in pseudorandom order to the
    sources that have too few.
    """
    drawn = stored(drawn, "drawn")
    found = {row["source_number"]: row["n"] for row in drawn.groupBy("source_number").agg(F.sum("count").alias("n")).collect()}
    total = np.array([found[number] for number in numbers.tolist()])
    spare, ends = np.maximum(total - planned, 0), np.cumsum(np.maximum(planned - total, 0))
    first = np.cumsum(spare) - spare

    def move(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at, base, count = np.searchsorted(numbers, frame["source_number"]), frame["base"].to_numpy(), frame["count"].to_numpy()
            start = base * spare[at] // total[at]
            moved = (base + count) * spare[at] // total[at] - start
            nth = np.repeat(first[at] + start - np.cumsum(moved) + moved, moved) + np.arange(moved.sum())
            to = np.searchsorted(ends, permuted(nth, np.full(len(nth), ends[-1]), np.zeros(len(nth))), side="right")
            yield pd.DataFrame({"shard": np.concatenate((frame["shard"], np.repeat(frame["shard"], moved))),
                                "source_number": np.concatenate((frame["source_number"], numbers[to])),
                                "count": np.concatenate((count - moved, np.ones(len(to), dtype=np.int64)))})

    return _based(drawn).mapInPandas(move, drawn.schema).groupBy("shard", "source_number").agg(F.sum("count").alias("count"))


def _based(drawn: DataFrame) -> DataFrame:
    """Add ``base``: the slots that the source has in earlier shards."""
    before = Window.partitionBy("source_number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return drawn.where("count > 0").withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0)))


def mix(sizes: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
        seed: int = 0) -> DataFrame:
    """The mix, one row for each run of a document's words in a slot.

    ``shard`` and ``slot`` say where, ``pass`` how often the source was used before, and ``doc_id``, ``first_word`` and
    ``words`` what stands there.  ``sizes`` and ``sources`` come from ``sized`` and ``plan``.
    """
    spark = sizes.sparkSession
    listed = sources.where("slots > 0").orderBy("source_number").collect()
    numbers = np.array([row["source_number"] for row in listed], dtype=np.int64)
    expected = np.array([row["slots"] for row in listed])
    slots = int(round(expected.sum()))
    shards = max(1, -(-slots // shard_slots))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole expected slots of each source, and a multinomial draw for those that their fractions leave open."""
        for frame in frames:
            for shard in frame["id"]:
                size = slots * (shard + 1) // shards - slots * shard // shards
                mean = expected / expected.sum() * size
                count = np.floor(mean).astype(np.int64)
                rest, odds = size - count.sum(), mean - count
                if rest > 0:
                    count += np.random.default_rng([seed, shard]).multinomial(rest, odds / odds.sum())
                yield pd.DataFrame({"shard": shard, "source_number": numbers, "count": count})

    schema = "shard long, source_number int, count long"
    if not slots:
        drawn = spark.createDataFrame([], schema)
    else:
        drawn = _corrected(spark.range(shards).mapInPandas(draw, schema), numbers, _whole(expected))
    taken = (_based(drawn)
             .withColumn("nth", F.explode(F.expr("sequence(base, base + count - 1)")))
             .join(F.broadcast(sources.select("source_number", "blocks")), "source_number")
             .withColumn("pass", F.expr("nth div blocks")))

    @F.pandas_udf("long")
    def place(index: pd.Series, size: pd.Series, source: pd.Series, turn: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), (source * 1_000_003 + turn * 7919 + seed).to_numpy()))

    taken = taken.select("shard", F.col("nth").alias("slot"), "source_number", "pass",
                         place(F.col("nth") % F.col("blocks"), "blocks", "source_number", "pass").alias("block"))
    return taken.join(_blocks(sizes, sources, block_words), ["source_number", "block"]).drop("block")


def _blocks(sizes: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """The documents of each source laid end to end and cut into blocks: one row per document and block."""
    numbered = (sizes.where("size > 0").withColumn("_source", F.struct("source"))
                .join(F.broadcast(sources.select(F.struct("source").alias("_source"), "source_number")), "_source"))
    placed = running_total(numbered.select("doc_id", "size", "source_number"), "source_number", "doc_id", F.col("size"), "start")
    end = F.col("start") + F.col("size")
    block_end = (F.col("block") + 1) * block_words
    return (placed.withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))))
            .withColumn("first_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
            .withColumn("words", F.least(end, block_end) - F.col("start") - F.col("first_word"))
            .select("source_number", "block", "doc_id", "first_word", "words"))


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix as texts: the columns of ``docs``, a row for each unbroken run of a document's words in one pass.

    A pass that uses a source whole gives back its documents whole; ``text`` and ``n_chars`` describe the run.
    """
    all_runs, run, all_words = (free_name(docs, name) for name in ("_runs", "_r", "_all"))
    order = Window.partitionBy("doc_id", "pass").orderBy("first_word")
    new_run = F.coalesce(F.lag(F.col("first_word") + F.col("words")).over(order) != F.col("first_word"), F.lit(True))
    runs = (mixed.select("doc_id", "pass", "first_word", "words").withColumn("_run", F.sum(new_run.cast("int")).over(order))
            .groupBy("doc_id", "pass", "_run").agg(F.min("first_word").alias("_first"), F.sum("words").alias("_words"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("pass", "_first", "_words")).alias(all_runs)))
    # Each word carries the white space after it, and the first one what stands before it.
    words = F.regexp_extract_all(F.col("text"), F.lit(f"(?:^[{SPACE}]+)?[^{SPACE}]+[{SPACE}]*"), F.lit(0))
    text = F.array_join(F.slice(all_words, F.col(f"{run}._first").cast("int") + 1, F.col(f"{run}._words").cast("int")), "")
    out = (docs.join(runs, "doc_id").withColumn(all_words, words).withColumn(run, F.explode(all_runs))
           .withColumn("text", text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def mixture(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    Documents without words, null texts included, have size 0 and give nothing; a null source is a source.
    """
    sizes = stored(sized(docs), "sizes")
    sources = plan(sizes)
    taken = mix(sizes, sources).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    known = sources.select(F.struct("source").alias("_source"), "source_size", "target")
    return (sizes.withColumn("_source", F.struct("source")).join(F.broadcast(known), "_source")
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")))
