"""Best-fit packing of documents into fixed-length training sequences.

The plan is made over the histogram of piece lengths, which has at most ``capacity`` entries whatever the
number of documents; pieces then take their planned places by their rank within their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcraft.llm.common import few_rows, running_total

#: Tokens of a sequence.
CAPACITY = 1024

PLAN_SCHEMA = "length int, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset int"


def pieces(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Cut documents of more than ``capacity`` tokens: a first piece with what is over, then full ones.

    ``tokens`` has ``doc_id`` and ``ids`` (32-bit bytes).  Returns ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids``; a document without tokens has no piece.
    """
    total = F.expr("cast(octet_length(ids) / 4 as long)")
    end = F.col("first") + F.col("piece") * capacity
    return (tokens.select("doc_id", "ids", total.alias("total")).where("total > 0")
            .withColumn("first", (F.col("total") - 1) % capacity + 1)
            .select("*", F.explode(F.sequence(F.lit(0), F.expr(f"cast(ceil(total / {capacity}) - 1 as int)"))).alias("piece"))
            .select("doc_id", "piece", F.greatest(end - capacity, F.lit(0)).alias("start"), end.alias("end"), "ids")
            .select("doc_id", "piece", "start", (F.col("end") - F.col("start")).cast("int").alias("length"),
                    F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * (end - start) as int))").alias("ids")))


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Best fit, longest first, over a histogram ``length -> number of pieces``; rows of ``PLAN_SCHEMA``.

    Sequences with equal room are handled as one run of numbers, so the work depends on the number of
    distinct lengths only.  A row gives the pieces of ranks first to last places in consecutive sequences,
    ``per_sequence`` in each, from ``first_offset`` on.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, number of sequences)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((size for size in room if size >= length), default=None)
            if free is None:
                free = capacity
                needed = -(-left // (capacity // length))
                room[capacity] = [(sequences, needed)]
                sequences += needed
            first, number = room[free].pop()
            if not room[free]:
                del room[free]
            fit = free // length
            used = min(number, left // fit) or 1
            placed = min(left, used * fit)
            plan.append((length, rank, rank + placed - 1, fit, first, capacity - free))
            filled = placed if used == 1 else fit
            rest = free - filled * length
            if rest:
                room.setdefault(rest, []).append((first, used))
            if number > used:
                room.setdefault(free, []).append((first + used, number - used))
            rank, left = rank + placed, left - placed
    return plan


def packed(lengths: DataFrame, capacity: int = CAPACITY, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity`` and ``keys`` that tell them apart.

    Every sequence is filled from offset 0 without gaps.  ``lengths`` is read several times: pass a stored table.
    """
    spark = lengths.sparkSession
    counts = {row["length"]: row["count"] for row in lengths.groupBy("length").count().collect()}
    plan = few_rows(spark, best_fit(counts, capacity), PLAN_SCHEMA)
    # One row for each step of the plan: their number follows the capacity, not the data.
    keyed = lengths.withColumn("_key", F.struct(*keys))
    ranked = running_total(keyed, "length", "_key", F.lit(1), "_rank").drop("_key")
    nth = F.col("_rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), "length")
            .where("_rank between first_rank and last_rank")
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("per_sequence")))
            .withColumn("offset", F.col("first_offset") + (nth % F.col("per_sequence")) * F.col("length"))
            .select(*lengths.columns, F.col("sequence_id").cast("long"), F.col("offset").cast("long")))


def sequences(placed: DataFrame) -> DataFrame:
    """Join placed pieces with ``ids`` into ``sequence_id``, ``doc_ids`` and ``ids`` (32-bit bytes), one row each.

    A sequence has at most ``capacity`` tokens, so no group can grow.
    """
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (placed.groupBy("sequence_id").agg(inside.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts.ids", F.lit(b""), lambda all_, ids: F.concat(all_, ids)).alias("ids")))
