"""Count terms in batches of text with numpy, by sorting packed terms.

Terms of up to 8 bytes become one unsigned 64-bit word and terms of up to 16 bytes two.  Words are radix-sorted, 16 bits
at a time, and equal neighbours are counted as runs.  Longer terms go to buckets by length, which are sorted as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that are counted together, unless a single text has more.
CHUNK_BYTES = 1 << 24
#: Letters of a term, A to Z as a to z: ASCII letters and all that lies beyond ASCII.  All else is 0.
_FOLDED = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)], dtype=np.uint8)


def terms(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, and the starts and lengths of the terms in texts that follow one another and stop at ``ends``."""
    codes = _FOLDED[data]
    inside = codes != 0
    fresh = np.ones(len(codes) + 1, dtype=bool)  # where a term that goes on would have to begin anew
    fresh[1:-1] = ~inside[:-1]
    fresh[ends] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    fresh[:-1] |= ~inside
    return codes, starts, np.flatnonzero(inside & fresh[1:]) + 1 - starts


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """A stable order by several columns of unsigned integers, the last one first in importance."""
    order = np.arange(len(words[0]))
    for column in words:
        for shift in range(0, column.dtype.itemsize * 8, 16):
            digit = ((column >> column.dtype.type(shift)) & column.dtype.type(0xFFFF)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(groups: np.ndarray, texts: np.ndarray, keys: list[np.ndarray], order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal group and keys: its first place, its length, and how many texts it spans."""
    changed = np.zeros(len(order), dtype=bool)
    changed[0] = True
    for column in [groups, *keys]:
        ordered = column[order]
        changed[1:] |= ordered[1:] != ordered[:-1]
    at = np.flatnonzero(changed)
    ordered = texts[order]
    new_text = changed.copy()
    new_text[1:] |= ordered[1:] != ordered[:-1]
    return order[at], np.diff(at, append=len(order)), np.add.reduceat(new_text, at, dtype=np.int64)


def counted(data: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and texts of every term of every group.  ``groups`` has a small number for each text."""
    codes, starts, sizes = terms(data, ends)
    text = np.searchsorted(ends, starts, side="right")
    group = groups[text].astype(np.uint32)
    padded = np.concatenate([codes, np.zeros(16, dtype=np.uint8)])
    words = np.ndarray((len(codes) + 8,), dtype=">u8", buffer=padded, strides=(1,))  # the eight bytes from each place on
    found = []

    def add(of: np.ndarray, keys: list[np.ndarray], order: np.ndarray) -> None:
        first, count, texts = _runs(group[of], text[of], keys, order)
        found.append((of[first], count, texts))

    def packed(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        cut = ((8 - np.clip(size, 0, 8)) * 8).astype(np.uint64)
        return np.where(size > 0, words[at].astype(np.uint64) >> np.minimum(cut, 63) << np.minimum(cut, 63), 0).astype(np.uint64)

    for least, most in ((1, 8), (9, 16)):
        of = np.flatnonzero((sizes >= least) & (sizes <= most))
        if len(of):
            keys = [packed(starts[of] + skip, sizes[of] - skip) for skip in range(0, most, 8)][::-1]
            add(of, keys, _radix_order([*keys, group[of]]))
    width = 16
    while width < sizes.max(initial=0):
        of = np.flatnonzero((sizes > width) & (sizes <= 2 * width))
        width *= 2
        if len(of):
            flat = np.zeros((len(of), width), dtype=np.uint8)
            row, place = _ragged(sizes[of])
            flat[row, place] = codes[starts[of][row] + place]
            keys = flat.view(f"S{width}").ravel()
            order = np.argsort(keys, kind="stable")
            add(of, [keys], order[np.argsort(group[of][order], kind="stable")])
    if not found:
        return np.empty(0, np.int64), pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int64)
    term, count, texts = map(np.concatenate, zip(*found, strict=True))
    row, place = _ragged(sizes[term])
    offsets = np.concatenate([[0], np.cumsum(sizes[term])]).astype(np.int32)
    names = pa.Array.from_buffers(pa.string(), len(term), [None, pa.py_buffer(offsets), pa.py_buffer(codes[starts[term][row] + place])])
    return group[term].astype(np.int64), names, count, texts


def _ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every cell of rows with these lengths."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _chunks(text: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and end of runs of rows with a bounded number of bytes."""
    ends = np.frombuffer(text.buffers()[1], dtype=np.int32)[text.offset:text.offset + len(text) + 1]
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, side="right")) - 1)
        yield at, to
        at = to


def term_counts(docs: DataFrame, by: list[str], text: str = "text") -> DataFrame:
    """``by``, ``term``, ``occurrences`` and ``documents``: how often a term stands in a group, and in how many rows of it.

    A term is a run of ASCII letters and characters beyond ASCII; only A to Z are lower-cased.  Null texts and null
    values of ``by`` count as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple, int] = {}
            keys = zip(*(column.to_pylist() for column in batch.columns[:-1]), strict=True)
            groups = np.array([seen.setdefault(key, len(seen)) for key in keys])
            names = [pa.array(column, pa.string()) for column in zip(*seen, strict=True)]
            texts = batch.column(len(by))
            for at, to in _chunks(texts):
                part = texts.slice(at, to - at)
                ends = np.frombuffer(part.buffers()[1], dtype=np.int32)[part.offset:part.offset + len(part) + 1]
                if ends[-1] > ends[0]:
                    data = np.frombuffer(part.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
                    group, term, n, rows = counted(data, ends[1:] - ends[0], groups[at:to])
                    yield pa.RecordBatch.from_arrays([*(name.take(pa.array(group)) for name in names), term, pa.array(n, pa.int64()),
                                                      pa.array(rows, pa.int64())], [*by, "term", "occurrences", "documents"])

    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in [*by, text]])
    schema = ", ".join(f"`{c}` string" for c in [*by, "term"])
    return (filled.mapInArrow(count, f"{schema}, occurrences long, documents long").groupBy(*by, "term")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))
