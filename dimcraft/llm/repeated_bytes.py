"""Remove long byte strings that occur more than once, anywhere in a corpus.

Every string of ``length`` bytes is filed under the smallest hash of the short grams in it, its anchor, so equal
strings always meet under one anchor.  Neighbouring strings with one anchor make a segment.  Segments whose anchor
stands in one place only are done; of the others each distinct text is kept once, with the number of its places.

The texts that meet are laid end to end and suffix-sorted.  On their Burrows-Wheeler transform intervals are
extended backwards breadth first: that yields the common prefixes of neighbouring suffixes by increasing length and
stops at ``length``.  Suffixes that are still not told apart then start with equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.llm.common import stored

#: Bytes from which on a repeated string is removed.
LENGTH = 400
#: Bytes of a gram; at most LENGTH.  Longer grams make more segments, of which fewer meet without being alike.
GRAM = 96
#: Bytes, about, of which the anchors are suffix-sorted together.
BLOCK = 1 << 18
#: Bytes that a task can suffix-sort.  An anchor with more text goes another way, string by string.
MOST = 1 << 22
#: Strings that one step of the anchor search covers, which bounds its memory for very long texts.
STEP = 1 << 20

_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def rolling(data: np.ndarray, width: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` bytes, composed from those of runs half as long."""
    whole, span, out, done = _BYTE[data], 1, None, 0
    while True:
        if width & span:  # append this power of two to what is composed so far
            keep = len(data) - done - span + 1
            out = whole if out is None else out[:keep] * np.uint64(pow(factor, span, 1 << 64)) + whole[done:done + keep]
            done += span
        if done == width:
            return out
        whole = whole[:-span] * np.uint64(pow(factor, span, 1 << 64)) + whole[span:]
        span *= 2


def scrambled_grams(data: np.ndarray, length: int) -> np.ndarray:
    """A well mixed hash of each gram."""
    mixed = rolling(data, min(GRAM, length))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def anchors(grams: np.ndarray, length: int) -> np.ndarray:
    """The smallest gram hash within each string of ``length`` bytes."""
    least = grams
    width, span = length - min(GRAM, length) + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:len(least) - (width - span)], least[width - span:])


def segments(docs: DataFrame, length: int) -> DataFrame:
    """The segments of all texts: ``doc_id``, ``start``, ``strings`` (how many start in it), ``anchor``, whether
    the anchor ``recurs`` in the text (1 or 0) and a 128-bit content hash (``one``, ``two``).  Texts shorter than
    ``length`` have none."""
    names = ["doc_id", "start", "strings", "anchor", "recurs", "one", "two"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, starts, counts, keys, recurs, digests = [], [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                for at in range(0, len(text) - length + 1, STEP):
                    data = np.frombuffer(text, dtype=np.uint8)[at:at + STEP + length - 1]
                    grams = scrambled_grams(data, length)
                    found = anchors(grams, length)
                    grams = np.sort(grams)
                    first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
                    count = np.diff(np.append(first, len(found)))
                    digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(
                        (at + first).tolist(), (at + first + count + length - 1).tolist(), strict=True)]
                    docs_.append(np.full(len(first), doc))
                    starts.append(at + first)
                    counts.append(count)
                    keys.append(found[first].view(np.int64))
                    recurs.append(np.isin(found[first], grams[1:][grams[1:] == grams[:-1]]).astype(np.int64))
            if docs_:
                pair = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
                columns = [np.concatenate(x) for x in (docs_, starts, counts, keys, recurs)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())], names)

    return docs.select("doc_id", "data").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols at least.

    The first symbols are compared as one number, then prefix doubling sorts only what is still tied.
    """
    size, bits = len(symbols), int(symbols.max()).bit_length() or 1
    span = 63 // bits
    padded = np.concatenate((symbols.astype(np.int64), np.zeros(span, dtype=np.int64)))
    keys = np.zeros(size, dtype=np.int64)
    for at in range(span):
        keys = keys << bits | padded[at:at + size]
    order, rank, tied = np.arange(size), np.full(size + 1, -1), np.arange(size)
    while True:
        by = np.argsort(keys)
        places, keys = order[tied][by], keys[by]
        order[tied] = places
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        starts = np.flatnonzero(first)
        rank[places] = np.repeat(tied[starts], np.diff(np.append(starts, len(tied))))
        tied = tied[~(first & np.append(first[1:], True))]
        if span >= depth or not len(tied):
            return order
        places = order[tied]
        keys = rank[places] * (size + 1) + rank[np.minimum(places + span, size)] + 1
        span *= 2


def equal_starts(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All positions in suffix order, and for each the number of its class: positions of one class start with the
    same ``length`` bytes.  ``data`` is not empty."""
    symbols = np.append(data.astype(np.int16) + 1, np.int16(0))  # the end sorts before everything
    order, size = suffix_order(symbols, length), len(symbols)
    before = symbols[order - 1]
    # Where each suffix goes when it is extended by the symbol before it, and the last place before it with that symbol.
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(size, dtype=np.int64)
    extended[by_symbol] = np.arange(size)
    previous = np.append(by_symbol, -1)[extended - 1]
    # Places that share less with their neighbour above than has been looked at; at first, nothing.
    apart = np.zeros(size + 1, dtype=bool)
    starts = symbols[order]
    low = np.flatnonzero(starts[1:] != starts[:-1]) + 1
    apart[[0, size]] = apart[low] = True
    for _ in range(1, length):
        if not len(low):
            break
        edges = np.flatnonzero(apart)
        count = edges[np.searchsorted(edges, low) + 1] - low
        inside = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        # The first suffix of an interval with a symbol starts an extended interval.
        found = extended[inside[previous[inside] < np.repeat(low, count)]]
        low = np.sort(found[~apart[found]])
        apart[low] = True
    return order, np.cumsum(apart[:-1])


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def repeated_in(texts: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated strings in texts that each stand in so many places: text number, first and last start."""
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(texts)), sizes)
    whole = np.append(np.arange(len(of)) <= ends[of] - length, False)  # strings that don't cross into the next text
    order, group = equal_starts(np.frombuffer(b"".join(texts), dtype=np.uint8), length)
    weight = np.where(whole, np.append(places[of], 0), 0)[order]
    flags = np.zeros(len(order), dtype=bool)
    flags[order] = np.bincount(group, weights=weight)[group] >= 2
    first, last = _ranges(flags & whole)
    return of[first], first - (ends - sizes)[of[first]], last - (ends - sizes)[of[first]]


def _sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of texts that meet under anchors with at most MOST bytes of text."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        text, first, last = repeated_in(rows.column("data").to_pylist(), rows.column("places").to_numpy(), length)
        return pa.RecordBatch.from_arrays([rows.column(name).take(pa.array(text)).combine_chunks() for name in ("anchor", "one", "two")]
                                          + [pa.array(first), pa.array(last)], ["anchor", "one", "two", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = held.column("anchor").to_numpy()
            starts = np.append(np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))), len(keys))
            size = np.concatenate(([0], np.cumsum([len(x) for x in held.column("data").to_pylist()])))[starts]
            at = 0
            for i in range(1, len(starts) - 1):  # the last anchor may go on in the next batch
                if size[i + 1] - size[at] > BLOCK:
                    yield solve(held.slice(starts[at], starts[i] - starts[at]))
                    at = i
            held = held.slice(starts[at])
        if held is not None and held.num_rows:
            yield solve(held)

    return (texts.select("anchor", "one", "two", "places", "data").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "anchor long, one long, two long, first long, last long"))


def _counted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of texts under anchors that very many different texts share: every string is counted."""
    names = ["anchor", "one", "two", "places", "first", "left", "right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                data = [np.frombuffer(x, dtype=np.uint8) for x in rows.column(4).to_pylist()]
                counts = [len(x) - length + 1 for x in data]
                same = [np.repeat(rows.column(i).to_numpy(), counts) for i in range(4)]
                hashes = [np.concatenate([rolling(x, length, factor) for x in data]).view(np.int64)
                          for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
                starts = np.concatenate([np.arange(n) for n in counts])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, [*same, starts, *hashes])), names)

    strings = texts.select("anchor", "one", "two", "places", "data").mapInArrow(run, ", ".join(f"{name} long" for name in names))
    often = strings.groupBy("left", "right").agg(F.sum("places").alias("n")).where("n > 1").select("left", "right")
    text = Window.partitionBy("anchor", "one", "two").orderBy("first")
    return (strings.where("places = 1").join(often, ["left", "right"], "left_semi")
            .withColumn("run", F.col("first") - F.row_number().over(text))  # the same for neighbouring strings
            .groupBy("anchor", "one", "two", "run").agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("run"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``spans``: starts and ends of the bytes that repeated strings cover; they may overlap.

    ``docs`` has ``doc_id`` and ``data`` (binary, not null).  Documents without repeats don't appear.
    """
    found = stored(segments(docs, length), "segments")
    content = ["anchor", "one", "two"]
    distinct = found.groupBy(*content).agg(F.count("*").alias("places"), F.max("recurs").alias("recurs"),
                                              F.min(F.struct("doc_id", "start", "strings")).alias("at"))
    meeting = (distinct.groupBy("anchor").agg((F.sum("places") + F.max("recurs")).alias("n"), F.sum(F.col("at.strings") + length).alias("bytes"))
               .where("n > 1").select("anchor", (F.col("bytes") > MOST).alias("large")))
    # All strings of a text that stands in several places are repeated; only the others are still to be judged.
    together = stored(distinct.join(meeting, "anchor"), "together")
    copies = together.where("places > 1").select(*content, F.lit(0).cast("long").alias("first"), (F.col("at.strings") - 1).alias("last"))
    open_ = together.where("places = 1").select("anchor").distinct()
    wanted = (together.join(open_, "anchor", "left_semi").select(F.col("at.doc_id").alias("doc_id"), F.struct(
        *content, "places", "large", "at.start", (F.col("at.strings") + length - 1).alias("size")).alias("s"))
        .groupBy("doc_id").agg(F.collect_list("s").alias("s")))
    texts = stored(docs.join(wanted, "doc_id").select("data", F.explode("s").alias("s")).select(
        "s.anchor", "s.one", "s.two", "s.places", "s.large",
        F.expr("substring(data, cast(s.start + 1 as int), cast(s.size as int))").alias("data")), "texts")
    repeats = _sorted_repeats(texts.where("not large"), length).union(_counted_repeats(texts.where("large"), length))
    repeats = repeats.union(copies)
    return (found.join(repeats, content).groupBy("doc_id").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))).alias("spans")))


def without_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes that stay).

    A byte goes if a string of ``length`` bytes over it also starts at any other place, in the same document or
    another.  Strings are judged on the input.  Null texts count as empty; ``doc_id`` is a unique integer.
    """
    data = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text_, spans in zip(batch.column(1), batch.column(2), strict=True):
                text_, kept, at, count = text_.as_py(), [], 0, 0
                end = -1
                for span in sorted((x["start"], x["end"]) for x in spans.as_py() or ()):
                    if span[0] > end:
                        kept.append(text_[at:span[0]])
                        count += 1
                    at = end = max(end, span[1])
                kept = b"".join([*kept, text_[at:]])
                out.append((len(text_), len(text_) - len(kept), count, kept))
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in columns[:3]),
                                              pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return data.join(repeated_spans(data, length), "doc_id", "left").select("doc_id", "data", "spans").mapInArrow(run, schema)
