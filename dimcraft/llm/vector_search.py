"""Approximate nearest neighbours by inner product: one navigable small-world graph per shard, results merged.

Vectors are dealt by hash into shards of bounded size.  Each shard becomes a hierarchy of graphs, stored as flat
arrays of neighbours.  A search descends the layers greedily and then walks the lowest one with a beam.  Blocks
of queries visit the shards one after another, so a task holds one graph and its block's best results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.llm.common import scratch_folder, stored
from dimcraft.llm.token_files import open_folder

#: Distinct vectors of a shard, on average.
SHARD_VECTORS = 6000
#: Neighbours of a vector in an upper layer; the lowest layer has twice as many.
LINKS = 16
#: Vectors that a search keeps as its best so far, and the share of vectors that reach the next layer up.
BEAM = 128
NEXT_LAYER = 1 / 16
#: Queries that a task searches together.
QUERY_BLOCK = 256

GRAPH_SCHEMA = "dim int, ids array<long>, copies array<int>, vectors binary, layers array<int>, links binary"


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so the largest inner product is the nearest."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def layer_links(points: np.ndarray, width: int) -> np.ndarray:
    """Neighbours of each point, -1 where there are fewer: near ones that don't lie behind a nearer neighbour,
    then links back from the points that chose it."""
    size, pool = len(points), min(len(points) - 1, 3 * width)
    out = np.full((size, width), -1, dtype=np.int32)
    if not pool:
        return out
    half = max(1, width // 2)
    chosen = np.full((size, half), -1, dtype=np.int32)
    for at in range(0, size, 1024):
        rows = np.arange(at, min(at + 1024, size))
        near = points[rows] @ points.T
        near[np.arange(len(rows)), rows] = -np.inf
        order = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        score = np.take_along_axis(near, order, axis=1)
        by = np.argsort(-score, axis=1, kind="stable")
        order, score = np.take_along_axis(order, by, axis=1), np.take_along_axis(score, by, axis=1)
        among = np.einsum("nid,njd->nij", points[order], points[order], optimize=True)
        taken, count = np.zeros(order.shape, dtype=bool), np.zeros(len(rows), dtype=int)
        for i in range(pool):
            behind = (taken & (among[:, i] > score[:, i, None])).any(axis=1)
            add = ~behind & (count < half)
            chosen[rows[add], count[add]] = order[add, i]
            taken[add, i] = True
            count += add
    # Links back fill the other half, nearest first; a point chosen by too many keeps its nearest.
    source, target = np.nonzero(chosen >= 0)[0], chosen[chosen >= 0]
    ends, starts = np.concatenate([source, target]), np.concatenate([target, source])
    both = np.unique(ends.astype(np.int64) * size + starts)
    ends, starts = both // size, both % size
    score = np.einsum("ij,ij->i", points[ends], points[starts])
    order = np.lexsort((-score, ends))
    ends, starts = ends[order], starts[order]
    place = np.arange(len(ends)) - np.searchsorted(ends, ends)
    fits = place < width
    out[ends[fits], place[fits]] = starts[fits]
    return out


def build(vectors: np.ndarray, seed: int = 0) -> tuple[list[int], np.ndarray]:
    """Layer sizes from the lowest up, and the neighbour arrays of all layers, flat, one after another.

    A layer holds the first so many vectors, whose order must be random.
    """
    points, sizes = lifted(vectors), [len(vectors)]
    while sizes[-1] * NEXT_LAYER >= 2:
        sizes.append(int(sizes[-1] * NEXT_LAYER))
    return sizes, np.concatenate([layer_links(points[:size], LINKS * (1 + (at == 0))).ravel() for at, size in enumerate(sizes)])


def search(queries: np.ndarray, vectors: np.ndarray, layers: list[int], links: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the vectors found nearest, at most ``beam``, nearest first; -1 fills up."""
    at, graphs = 0, []
    for level, size in enumerate(layers):
        width = LINKS * (1 + (level == 0))
        graphs.append(links[at:at + size * width].reshape(size, width))
        at += size * width
    entry = np.zeros((len(queries), 1), dtype=np.int64)
    for level in range(len(layers) - 1, -1, -1):
        entry = _walk(queries, vectors, graphs[level], entry, beam if level == 0 else 8)
    return entry


def _walk(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """Best-first walks of all queries at once: each step opens a query's best few vectors not yet opened."""
    count = len(queries)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, len(graph) + 1), dtype=bool)  # the last column stands for "no neighbour"
    seen[:, -1] = True
    best = np.full((count, beam), -1, dtype=np.int64)
    score = np.full((count, beam), -np.inf)
    opened = np.ones((count, beam), dtype=bool)
    width = min(entry.shape[1], beam)
    best[:, :width] = entry[:, :width]
    score[:, :width] = np.where(best[:, :width] >= 0, np.einsum("nd,nkd->nk", queries, vectors[best[:, :width]]), -np.inf)
    opened[:, :width] = best[:, :width] < 0
    seen[rows, best] = True
    while True:
        active = np.flatnonzero(~opened.all(axis=1))
        if not len(active):
            return best
        order = np.argsort(np.where(opened[active], np.inf, -score[active]), axis=1, kind="stable")[:, :4]
        picked = np.where(np.take_along_axis(opened[active], order, axis=1), -1, np.take_along_axis(best[active], order, axis=1))
        opened[active[:, None], order] = True
        found = np.where(picked[:, :, None] >= 0, graph[picked], -1).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found = np.where(seen[active[:, None], found], -1, found)
        seen[active[:, None], found] = True
        near = np.where(found >= 0, np.einsum("nd,nkd->nk", queries[active], vectors[found], optimize=True), -np.inf)
        all_score = np.hstack([score[active], near])
        keep = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
        score[active] = np.take_along_axis(all_score, keep, axis=1)
        best[active] = np.take_along_axis(np.hstack([best[active], found]), keep, axis=1)
        opened[active] = np.take_along_axis(np.hstack([opened[active], found < 0]), keep, axis=1)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector can be compared: not null, finite throughout and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def index(vectors: DataFrame, folder: str, copies: int, key: str = "vec_id", vector: str = "embedding") -> None:
    """Write the graphs of all vectors below ``folder``, a new shared path.

    Equal vectors are one point, which carries its ``copies`` smallest keys: more can't be among as many nearest.
    """
    rows = usable(vectors, vector).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    same = Window.partitionBy("vector").orderBy("id")
    points = stored(rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= copies)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "points")
    shards = max(1, -(-points.count() // SHARD_VECTORS))

    def graph(table: pa.Table) -> pa.Table:
        ids = table.column("ids").to_pylist()
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order = np.argsort([x[0] for x in ids])
        order = np.random.default_rng(0).permutation(order)  # the same graph whatever the order of arrival
        flat = flat[order]
        layers, links = build(flat.astype(np.float64))
        return pa.table({
            "dim": pa.array([flat.shape[1]], pa.int32()), "ids": [[x for i in order for x in ids[i]]],
            "copies": pa.array([[len(ids[i]) for i in order]], pa.list_(pa.int32())),
            "vectors": [flat.astype("<f4").tobytes()], "layers": pa.array([layers], pa.list_(pa.int32())),
            "links": [links.astype("<i4").tobytes()]})

    (points.withColumn("shard", F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.lit(shards))).withColumn("dim", F.size("vector"))
     .groupBy("dim", "shard").applyInArrow(graph, GRAPH_SCHEMA).write.parquet(folder))


def nearest(queries: DataFrame, folder: str, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed vectors of each query but itself: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the inner product in double precision; ties go to the smaller ``vec_id``.  Queries that can't be
    compared, or that find no other vector of their dimension, have no rows.  The index must carry ``k + 1`` copies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(1)
            sizes = np.diff(asked.offsets.to_numpy())
            flat, ids = asked.flatten().to_numpy(zero_copy_only=False).astype(np.float64), batch.column(0).to_numpy()
            for dim in np.unique(sizes):
                of = np.flatnonzero(sizes == dim)
                starts = np.cumsum(sizes)[of] - dim
                for at in range(0, len(of), QUERY_BLOCK):
                    rows = slice(at, at + QUERY_BLOCK)
                    yield _merged(ids[of][rows], flat[starts[rows, None] + np.arange(dim)], folder, k)

    rows = usable(queries, vector).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    blocks = max(1, -(-rows.count() // QUERY_BLOCK))
    return rows.repartition(blocks, "id").mapInArrow(run, "query_id long, rank int, vec_id long, score double")


def _merged(ids: np.ndarray, queries: np.ndarray, folder: str, k: int) -> pa.RecordBatch:
    """Search every shard for one block of queries and keep the best of all."""
    best_id = np.empty((len(ids), 0), dtype=np.int64)
    best = np.empty((len(ids), 0))
    for shard in _graphs(folder, queries.shape[1]):
        vectors = np.frombuffer(shard["vectors"], dtype="<f4").reshape(-1, queries.shape[1]).astype(np.float64)
        copies = np.array(shard["copies"])
        members = np.full((len(copies) + 1, copies.max()), -1, dtype=np.int64)
        place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        members[np.repeat(np.arange(len(copies)), copies), place] = shard["ids"]
        found = search(queries, vectors, shard["layers"], np.frombuffer(shard["links"], dtype="<i4"))[:, :k + 1]
        score = np.einsum("nd,nkd->nk", queries, vectors[found])
        one = members[found]
        score = np.where((one >= 0) & (one != ids[:, None, None]), score[:, :, None], -np.inf).reshape(len(ids), -1)
        best_id, best = np.hstack([best_id, one.reshape(len(ids), -1)]), np.hstack([best, score])
        order = np.lexsort((best_id, -best), axis=1)[:, :k]
        best_id, best = np.take_along_axis(best_id, order, axis=1), np.take_along_axis(best, order, axis=1)
    row, rank = np.nonzero(best > -np.inf)
    return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(rank + 1, pa.int32()), pa.array(best_id[row, rank]),
                                       pa.array(best[row, rank])], ["query_id", "rank", "vec_id", "score"])


def _graphs(folder: str, dim: int) -> Iterator[dict]:
    """The graphs of vectors with ``dim`` components, one at a time."""
    store, root = open_folder(folder)
    for file in sorted(x.path for x in store.get_file_info(fs.FileSelector(root)) if x.path.endswith(".parquet")):
        with store.open_input_file(file) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=1):
                if batch.column(0)[0].as_py() == dim:
                    yield batch.to_pylist()[0]


def neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Index ``vectors`` and search them for ``queries``, both with ``vec_id`` and ``embedding``."""
    folder = scratch_folder(vectors.sparkSession, "graphs")
    index(vectors, folder, k + 1)
    return nearest(queries, folder, k)
