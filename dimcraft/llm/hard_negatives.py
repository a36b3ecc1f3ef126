"""Hard negatives: rows of another label that score nearly as high for an anchor as its own positives.

Scores are inner products of whole numbers.  Every vector is stored with a code of one bit for each axis of a random
rotation, its alignment with that code, and the length of the rest.  For an anchor the code gives an estimate by counting
bits, and the Cauchy-Schwarz inequality bounds what the rest can add.  Only rows whose interval reaches the scores that are
wanted are scored exactly, so the result is that of comparing every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcraft.llm.common import scratch_folder, stored
from dimcraft.llm.token_files import open_folder

#: Vectors of a stored block and anchors of a task, about.
BLOCK_VECTORS = 4096
TASK_ANCHORS = 512
#: Bits to which an anchor's components are rounded for counting; the rounding widens the interval.
ANCHOR_BITS = 6
#: Sums of products below this are exact in double precision.
_EXACT = 2.0 ** 53

BLOCK_SCHEMA = "dim int, label long, ids array<long>, vectors binary, centre binary, codes binary, aligned binary, rest binary"
FOUND_SCHEMA = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    words = np.zeros((len(bits), -(-bits.shape[1] // 64) * 8), dtype=np.uint8)
    short = np.packbits(bits, axis=1)
    words[:, :short.shape[1]] = short
    return words.view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The vectors' centre and, of each one's rotated difference from it: sign bits, alignment with them, length of the rest."""
    centre = vectors.mean(axis=0)
    turned = (vectors - centre) @ rotation(vectors.shape[1])
    bits = turned > 0
    aligned = np.where(bits, turned, -turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return centre, packed(bits), aligned, np.sqrt(np.maximum((turned ** 2).sum(axis=1) - aligned ** 2, 0))


def bounds(anchors: np.ndarray, centre: np.ndarray, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each vector can have for each anchor."""
    size, top = anchors.shape[1], (1 << ANCHOR_BITS) - 1
    turned = anchors @ rotation(size)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / top, 1e-12)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    counts = np.zeros((len(anchors), len(codes)))
    for bit in range(ANCHOR_BITS):
        plane = packed(levels >> bit & 1)
        for word in range(codes.shape[1]):
            counts += np.bitwise_count(plane[:, word, None] & codes[None, :, word]) * float(1 << bit)
    ones = np.bitwise_count(codes).sum(axis=1)
    # The anchor's component along each code: the sum of its rounded values, each with the sign of its bit.
    along = (low * (2.0 * ones - size) + step * (2 * counts - levels.sum(axis=1, keepdims=True))) / np.sqrt(size)
    slack = step * np.sqrt(size) / 2
    beside = np.sqrt(np.maximum((turned ** 2).sum(axis=1, keepdims=True) - np.maximum(np.abs(along) - slack, 0) ** 2, 0))
    estimate = (anchors @ centre)[:, None] + aligned * along
    reach = aligned * slack + rest * beside
    reach += 1e-9 * (np.abs(estimate) + reach) + 1e-6  # rounding of doubles
    return estimate - reach, estimate + reach


def scores(anchors: np.ndarray, vectors: np.ndarray, anchor: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products of pairs of rows of whole numbers."""
    if not len(anchor):
        return np.empty(0, dtype=np.int64)
    if np.abs(anchors).max() * np.abs(vectors).max() * anchors.shape[1] >= _EXACT:
        return np.array([sum(int(x) * int(y) for x, y in zip(anchors[i], vectors[j], strict=True))
                         for i, j in zip(anchor, vector, strict=True)]).astype(np.int64)
    if len(anchor) * 16 > len(anchors) * len(vectors):  # nearly all pairs
        return (anchors @ vectors.T)[anchor, vector].astype(np.int64)
    return np.concatenate([np.einsum("ij,ij->i", anchors[anchor[at:at + 65536]], vectors[vector[at:at + 65536]])
                           for at in range(0, len(anchor), 65536)]).astype(np.int64)


class Best:
    """The ``k`` highest scores of each of ``n`` owners, ties to smaller ids."""

    def __init__(self, n: int, k: int):
        self.k, self.ids, self.scores = k, np.full((n, k), -1, dtype=np.int64), np.full((n, k), -np.inf)

    def least(self, lower: np.ndarray) -> np.ndarray:
        """A score that a row needs to get in, given scores that rows of the present block are sure to reach."""
        if lower.shape[1] < self.k:
            return self.scores[:, -1:]
        return np.maximum(self.scores[:, -1:], np.partition(lower, -self.k, axis=1)[:, -self.k, None])

    def add(self, owner: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        order = np.lexsort((ids, -score, owner))
        owner, ids, score = owner[order], ids[order], score[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        fits = place < self.k
        new_ids, new = np.full_like(self.ids, -1), np.full_like(self.scores, -np.inf)
        new_ids[owner[fits], place[fits]], new[owner[fits], place[fits]] = ids[fits], score[fits]
        ids, score = np.hstack([self.ids, new_ids]), np.hstack([self.scores, new])
        order = np.lexsort((ids, -score), axis=1)[:, :self.k]
        self.ids, self.scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(score, order, axis=1)


def whole_numbers(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label``, ``dim`` and ``vector``: each component times ``scale``, rounded down.

    Rows with a null label, a null or empty vector, or a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.size(vector).alias("dim"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    return ids, table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def _split(rows: DataFrame, size: int) -> DataFrame:
    """Rows with a ``part``, so that each dimension, label and part has about ``size`` rows at most."""
    largest = rows.groupBy("dim", "label").count().agg(F.max("count")).first()[0] or 1
    return rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(-(-largest // size))))


def _blocks(folder: str, dim: int) -> Iterator[dict]:
    store, root = open_folder(folder)
    files = store.get_file_info(fs.FileSelector(f"{root}/dim={dim}", recursive=True))
    for file in sorted(x.path for x in files if x.path.endswith(".parquet")):
        with store.open_input_file(file) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=1):
                block = batch.to_pylist()[0]
                block["label"] = int(file.rsplit("label=", 1)[1].split("/")[0])
                yield block


def _search(ids: np.ndarray, anchors: np.ndarray, label: int, folder: str, positives: int, negatives: int, low: int, high: int) -> list[tuple]:
    """Negatives of anchors of one label, from two passes over the blocks: its own label's, then all others."""
    size, best = anchors.shape[1], Best(len(ids), positives)

    def read(own: bool) -> Iterator[tuple]:
        for block in _blocks(folder, size):
            if (block["label"] == label) == own:
                vectors = np.frombuffer(block["vectors"]).reshape(-1, size)
                codes = np.frombuffer(block["codes"], dtype=np.uint64).reshape(len(vectors), -1)
                yield np.array(block["ids"]), vectors, *bounds(
                    anchors, np.frombuffer(block["centre"]), codes, np.frombuffer(block["aligned"]), np.frombuffer(block["rest"]))

    for keys, vectors, lower, upper in read(own=True):
        other = ids[:, None] != keys
        anchor, vector = np.nonzero(other & (upper >= best.least(np.where(other, lower, -np.inf))))
        best.add(anchor, keys[vector], scores(anchors, vectors, anchor, vector))
    owner, place = np.nonzero(best.scores > -np.inf)
    if not len(owner):
        return []
    reached = best.scores[owner, place].astype(np.int64)
    # Scores s with low * positive <= 100 * s <= high * positive.
    least, most = -(-low * reached // 100), high * reached // 100
    hard = Best(len(owner), negatives)
    for keys, vectors, lower, upper in read(own=False):
        wanted = np.zeros(lower.shape, dtype=bool)
        for at in range(positives):  # the positives of all anchors at this place, so that one table of bounds serves them
            of = np.flatnonzero(place == at)
            inside = (lower[owner[of]] >= least[of, None]) & (upper[owner[of]] <= most[of, None])
            needed = np.maximum(least[of, None], _row_least(hard, of, np.where(inside, lower[owner[of]], -np.inf)))
            wanted[owner[of]] |= (upper[owner[of]] >= needed) & (lower[owner[of]] <= most[of, None])
        anchor, vector = np.nonzero(wanted)
        score = scores(anchors, vectors, anchor, vector)
        first, last = np.searchsorted(anchor, owner, side="left"), np.searchsorted(anchor, owner, side="right")
        pair = np.repeat(np.arange(len(owner)), last - first)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + np.repeat(first, last - first)
        fits = (score[at] >= least[pair]) & (score[at] <= most[pair])
        hard.add(pair[fits], keys[vector[at[fits]]], score[at[fits]])
    pair, rank = np.nonzero(hard.scores > -np.inf)
    return list(zip(ids[owner[pair]].tolist(), best.ids[owner[pair], place[pair]].tolist(), (rank + 1).tolist(), hard.ids[pair, rank].tolist(),
                    reached[pair].tolist(), hard.scores[pair, rank].astype(np.int64).tolist(), strict=True))


def _row_least(best: Best, rows: np.ndarray, lower: np.ndarray) -> np.ndarray:
    part = Best(0, best.k)
    part.scores = best.scores[rows]
    return part.least(lower)


def mined(vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
          positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each of ``anchors`` and each of its ``positives``, up to ``negatives`` hard negatives among ``vectors``.

    A positive is one of the other rows of the anchor's label with the highest scores.  A hard negative has another label and
    a score of ``low`` to ``high`` per cent of the positive's.  Higher scores come first, ties go to the smaller key.  Vectors
    of another length than the anchor's are never compared with it.  Keys are unique integers.
    """
    folder = scratch_folder(vectors.sparkSession, "codes")
    rows = stored(whole_numbers(vectors, key, vector, label, scale), "vectors")

    def block(table: pa.Table) -> pa.Table:
        ids, flat = _matrix(table)
        return pa.table({"dim": pa.array([flat.shape[1]], pa.int32()), "label": table.column("label")[:1].combine_chunks(), "ids": [ids.tolist()],
                         "vectors": [flat.tobytes()]}
                        | {name: [part.tobytes()] for name, part in zip(("centre", "codes", "aligned", "rest"), encode(flat), strict=True)})

    (_split(rows, BLOCK_VECTORS).groupBy("dim", "label", "part").applyInArrow(block, BLOCK_SCHEMA)
     .write.partitionBy("dim", "label").parquet(folder))

    def search(table: pa.Table) -> pa.Table:
        ids, flat = _matrix(table)
        found = _search(ids, flat, table.column("label")[0].as_py(), folder, positives, negatives, low, high)
        names = [field.split()[0] for field in FOUND_SCHEMA.split(", ")]
        columns = list(zip(*found, strict=True)) or [[]] * len(names)
        return pa.table([pa.array(c, pa.int32() if name == "rank" else pa.int64()) for name, c in zip(names, columns, strict=True)], names)

    asked = _split(stored(whole_numbers(anchors, key, vector, label, scale), "anchors"), TASK_ANCHORS)
    # A task for each part: they are short to read and long to search, so Spark must not merge them by their size.
    tasks = asked.select("dim", "label", "part").distinct().count()
    return asked.repartition(max(tasks, 1), "dim", "label", "part").groupBy("dim", "label", "part").applyInArrow(search, FOUND_SCHEMA)
