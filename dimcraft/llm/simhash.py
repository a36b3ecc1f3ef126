"""Near-duplicate documents by SimHash: 64-bit fingerprints linked through BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree on at least two of ``radius + 2`` equal bands of
bits.  So each fingerprint goes to one shard for every pair of bands, and only the fingerprints of one shard are
compared, through a BK-tree: the children of a tree node are keyed by their bit distance to it, and a search
follows only keys within the radius.  Shards that are too large are dealt out again by the bits that are still
free, which bounds every tree whatever the number of similar documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcraft.llm.common import components, stored

BITS = 64
#: A shard of more fingerprints is dealt out again.
TREE_NODES = 2048
#: Pairs of query and tree node that a search holds at once.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingles' hashes have it.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count each time.  A text with fewer
    words than a shingle is one shingle; a text without words has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle, 0)
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    ends = (ends[shingle - 1:] if len(words) > shingle else ends[-1:]) - 1
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last + 1, 1 << 16):
        spans = zip(starts[at:min(at + (1 << 16), last + 1)].tolist(), ends[at:at + (1 << 16)].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in spans]), dtype=np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > last + 1).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row, from its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(key, text).mapInArrow(run, "doc_id long, fingerprint long")


def agreeing_masks(free: int, radius: int) -> list[int]:
    """Bit masks, signed, of every pair of bands into which the set bits of ``free`` fall."""
    bits = [bit for bit in range(BITS) if free >> bit & 1]
    bands = [sum(1 << bit for bit in band) for band in np.array_split(np.array(bits, dtype=object), radius + 2)]
    return [_signed(a | b) for a, b in combinations(bands, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


class Trees:
    """BK-trees of many shards at once, as flat arrays; the first fingerprint of a shard is its root."""

    def __init__(self, prints: np.ndarray, roots: np.ndarray):
        self.prints, self.roots = prints, roots
        keys, children = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        items = np.flatnonzero(roots != np.arange(len(roots)))
        nodes = roots[items]
        while len(items):
            edges = nodes * (BITS + 1) + np.bitwise_count(prints[items] ^ prints[nodes])
            edges, first, of = np.unique(edges, return_index=True, return_inverse=True)
            keys.append(edges)
            children.append(items[first])
            rest = np.ones(len(items), dtype=bool)
            rest[first] = False
            nodes, items = items[first][of][rest], items[rest]
        self.keys, self.children = np.concatenate(keys), np.concatenate(children)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.children = self.keys[order], self.children[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of different fingerprints of one tree within ``radius`` bits, in bounded blocks."""
        block = FRONTIER // 64
        stack = [(np.arange(at, min(at + block, len(self.roots))),) for at in range(0, len(self.roots), block)]
        stack = [(queries, self.roots[queries]) for queries, in stack]
        while stack:
            queries, nodes = stack.pop()
            far = np.bitwise_count(self.prints[queries] ^ self.prints[nodes]).astype(np.int64)
            near = (far <= radius) & (nodes < queries)
            yield queries[near], nodes[near]
            low = np.searchsorted(self.keys, nodes * (BITS + 1) + np.maximum(far - radius, 1))
            high = np.searchsorted(self.keys, nodes * (BITS + 1) + np.minimum(far + radius, BITS), side="right")
            counts = high - low
            queries = np.repeat(queries, counts)
            at = np.arange(len(queries)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
            nodes = self.children[at]
            stack += [(queries[i:i + FRONTIER], nodes[i:i + FRONTIER]) for i in range(0, len(queries), FRONTIER)]


def joined(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each of ``size`` items reaches over the links."""
    label = np.arange(size)
    for a, b in links:
        while True:
            one, two = label[a], label[b]
            apart = one != two
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
            while (label != (jumped := label[label])).any():
                label = jumped
    return label


def shard_edges(shards: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the similar fingerprints of each shard, fewer than it has fingerprints."""

    def link(rows: pa.Table) -> pa.RecordBatch:
        mask, value, prints, nodes = (column.to_numpy() for column in rows.columns)
        first = np.concatenate(([True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])))
        at = np.flatnonzero(first)[np.cumsum(first) - 1]
        label = joined(len(at), Trees(prints.view(np.uint64), at).links(radius))
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            mask, value = held.column(0).to_numpy(), held.column(1).to_numpy()
            whole = int(np.argmax((mask == mask[-1]) & (value == value[-1])))  # the last shard may go on
            if whole >= 1 << 14:
                yield link(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield link(held)

    return (shards.select("mask", "value", "fingerprint", "node").repartition("mask", "value")
            .sortWithinPartitions("mask", "value", "fingerprint").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed) and ``component_id``.

    Fingerprints of at most ``radius`` differing bits are linked; ``component_id`` is the smallest ``doc_id``
    that a document reaches over links, its own included.  ``doc_id`` is unique and not null.  Texts without
    words, null included, share the fingerprint zero and are linked like any other.  Copies count as one
    fingerprint, so a large group of them costs no more than one document.
    """
    prints = stored(fingerprints(docs, shingle, key, text), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")

    def dealt(rows: DataFrame, masks) -> DataFrame:
        return (rows.withColumn("mask", F.explode(masks))
                .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))))

    first = agreeing_masks((1 << BITS) - 1, radius)
    shards = dealt(nodes, F.array(*map(F.lit, first)))
    large = stored(shards.groupBy("mask", "value").count().where(F.col("count") > TREE_NODES).drop("count"), "shards")
    if not large.isEmpty():
        finer = F.create_map(*[x for mask in first for x in (F.lit(mask), F.array(*[
            F.lit(_signed((mask | more) % (1 << BITS))) for more in agreeing_masks(~mask % (1 << BITS), radius)]))])
        again = shards.join(large, ["mask", "value"], "left_semi").select("fingerprint", "node", finer["mask"].alias("masks"))
        shards = shards.join(large, ["mask", "value"], "left_anti").unionByName(dealt(again, F.col("masks")).drop("masks"))
    found = components(shard_edges(shards, radius))
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
