"""Token corpora as flat binary files: unsigned integers plus 64-bit document offsets.

A corpus folder holds, for each part, ``<name>.bin`` (token ids, little-endian unsigned 16- or 32-bit
integers, nothing else) and ``<name>.idx`` (three runs of little-endian 64-bit integers of equal length n:
the documents' keys, their first token's place within the part, and the place after their last token).
``corpus.json`` lists the parts in key order, each with its base: the number of tokens in all parts before
it, from a prefix sum over the parts.  A trainer maps a part into memory and slices it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dimcraft.llm.tokens import END_ID, groups, word_encoder

WIDTHS = {2: "<u2", 4: "<u4"}
#: Tokens of neighbouring documents that are read together, unless a single document has more.
RUN_TOKENS = 1 << 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path that a folder name stands for: a plain path, or an address such as hdfs: or s3:."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      width: int | None = None, parts: int | None = None) -> None:
    """Encode whole texts and write them in ascending key order below ``folder``, a shared path.

    ``key`` is a unique integer; null texts count as empty; each document ends with the end id.  ``width`` is
    the number of bytes of one id, by default two if the vocabulary allows it and else four.  There are as many
    ``parts`` as the input has partitions, which grow with it, or as the session shuffles into if that is more.
    An attempt that is lost leaves files that ``corpus.json`` doesn't list.  An empty table gives a corpus without parts.
    """
    spark, texts_ = docs.sparkSession, docs.select(key, text)
    parts = parts or max(int(spark.conf.get("spark.sql.shuffle.partitions")), texts_.rdd.getNumPartitions())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        encoder = word_encoder(tokenizer)
        size = width or (2 if len(encoder.opens) <= 1 << 16 else 4)
        number = TaskContext.get().partitionId()
        name = f"part-{number:06d}-{uuid.uuid4().hex[:8]}"
        end = np.array([END_ID], dtype=WIDTHS[size]).tobytes()
        keys: list[np.ndarray] = []
        sizes: list[int] = []
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                keys.append(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"))
                for _, texts in groups(batch.column(1)):
                    for ids in encoder.encode(texts):
                        flat = np.frombuffer(ids, dtype="<u4").astype(WIDTHS[size]).tobytes() + end
                        sizes.append(len(flat) // size)
                        out.write(flat)
        if not sizes:
            store.delete_file(f"{root}/{name}.bin")
            return
        ends = np.cumsum(sizes, dtype="<i8")
        with store.open_output_stream(f"{root}/{name}.idx") as out:
            for column in (np.concatenate(keys), ends - np.array(sizes, dtype="<i8"), ends):
                out.write(column.tobytes())
        yield pa.RecordBatch.from_pydict({"number": [number], "name": [name], "docs": [len(sizes)],
                                          "tokens": [int(ends[-1])], "width": [size]})

    listed = (texts_.repartitionByRange(parts, key).sortWithinPartitions(key)
              .mapInArrow(write, "number long, name string, docs long, tokens long, width long").collect())
    listed.sort(key=lambda part: part["number"])
    bases = accumulate((part["tokens"] for part in listed), initial=0)
    corpus = {"width": listed[0]["width"] if listed else width or 2, "end_id": END_ID, "parts": [
        {"name": part["name"], "docs": part["docs"], "tokens": part["tokens"], "base": base}
        for part, base in zip(listed, bases)]}
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/corpus.json") as out:
        out.write(json.dumps(corpus).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` (unsigned 32-bit little-endian bytes)
    of every document of a token corpus, read a run of documents at a time."""
    store, root = open_folder(folder)
    with store.open_input_stream(f"{root}/corpus.json") as source:
        corpus = json.loads(source.read())
    width = corpus["width"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                keys, starts, ends = _part_index(folder, part["name"])
                at = 0
                while at < len(keys):
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + RUN_TOKENS, side="right")))
                    tokens, first = _part_tokens(folder, part["name"], width, int(starts[at]), int(ends[to - 1])), starts[at]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[at:to]), pa.array(part["base"] + starts[at:to]),
                        pa.array([tokens[starts[i] - first:ends[i] - first].astype("<u4").tobytes() for i in range(at, to)], pa.binary()),
                    ], ["doc_id", "start", "ids"])
                    at = to

    parts = [(part["name"], part["base"]) for part in corpus["parts"]]
    listed = spark.createDataFrame(parts, "name string, base long").repartition(max(1, len(parts)))
    return listed.mapInArrow(read, "doc_id long, start long, ids binary")


def _part_index(folder: str, name: str) -> np.ndarray:
    store, root = open_folder(folder)
    with store.open_input_stream(f"{root}/{name}.idx") as source:
        return np.frombuffer(source.read(), dtype="<i8").reshape(3, -1)


def _part_tokens(folder: str, name: str, width: int, start: int, end: int) -> np.ndarray:
    """Tokens ``start`` to ``end`` of a part: mapped into memory on a mounted store, else only their bytes are read."""
    store, root = open_folder(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}.bin", dtype=WIDTHS[width], mode="r")[start:end]
    with store.open_input_file(f"{root}/{name}.bin") as source:
        source.seek(start * width)
        return np.frombuffer(source.read((end - start) * width), dtype=WIDTHS[width])
