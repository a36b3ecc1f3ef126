"""Duplicate removal against plain versions of the same definitions."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from dimcraft.llm import exact_dedup, line_dedup, repeated_bytes, simhash


@pytest.mark.parametrize("tree_nodes", [2048, 2])
def test_near_duplicates(docs, corpus, monkeypatch, tree_nodes):
    monkeypatch.setattr(simhash, "TREE_NODES", tree_nodes)
    prints = {}
    for key, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0
    group = {key: key for key in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs, 3, 2).collect()}
    assert got == {key: (prints[key], group[key]) for key in prints}


def test_exact_duplicates(docs, corpus):
    groups = defaultdict(list)
    for key, text, *_ in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key))
    want = {(key, min(rows)[1], len(rows), key == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, rows in groups.items() for _, key in rows}
    assert {tuple(r) for r in exact_dedup.duplicate_texts(docs).collect()} == want


def test_repeated_lines(spark):
    # Made-up documents; runs count from 5 words on.
    texts = {1: "head\none two three\nfour five six\ntail", 2: "x\none two three\n\nfour five six\ny",
             3: "one two three\nother", 4: "a b c d e f\na b c d e f\nz", 5: None, 6: "", 7: "one two three\nfour five six"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(docs, 5).collect()}
    assert got == texts | {2: "x\ny", 4: "a b c d e f\nz", 7: ""}


def test_white_space_at_line_ends_does_not_hide_a_copy(spark):
    # Made-up documents: the same two lines with other line ends, and indented.
    texts = {1: "head\none two three\nfour five six\ntail", 2: "x\r\none two three\r\nfour five six\r\ny\r\n",
             3: "z\n\tone two three\u00a0\n\t four five six \t\nw"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(docs, 5).collect()}
    assert got == {1: texts[1], 2: "x\r\ny\r\n", 3: "z\nw"}


def test_long_copies_and_clashing_columns(spark):
    # Made-up documents: one text of very many lines, its copy with a line of its own in the middle, and a null.
    lines = [f"line {number} of a long text" for number in range(200_000)]
    texts = {1: "\n".join(lines), 2: "\n".join([*lines[:70_000], "own", *lines[70_000:]]), 3: None}
    docs = spark.createDataFrame([(key, text, key * 10, "x") for key, text in texts.items()],
                                 "doc_id long, text string, _lines long, n_removed string")
    got = line_dedup.without_repeats(docs)
    assert got.columns == ["doc_id", "text", "_lines", "n_removed"]
    assert {tuple(r) for r in got.collect()} == {(1, texts[1], 10, 0), (2, "own", 20, 200_000), (3, None, 30, 0)}


def test_equal_starts():
    rng = np.random.default_rng(3)
    for letters, length in [(1, 5), (2, 3), (2, 12), (3, 7), (26, 2), (250, 1)]:
        for size in (1, 2, 40, 90):
            data = rng.integers(0, letters, size, dtype=np.uint8)
            data = np.concatenate((data, data[:size // 2], data))
            order, group = repeated_bytes.equal_starts(data, length)
            starts = [(data.astype(int) + 1).tolist()[i:i + length] for i in order]
            assert starts == sorted(starts)
            assert [a == b for a, b in zip(starts[1:], starts)] == (group[1:] == group[:-1]).tolist()


@pytest.mark.parametrize("block, most", [(1 << 18, 1 << 22), (300, 1 << 22), (300, 300)])
def test_repeated_bytes(docs, corpus, monkeypatch, block, most):
    monkeypatch.setattr(repeated_bytes, "BLOCK", block)
    monkeypatch.setattr(repeated_bytes, "MOST", most)
    length, data = 100, {key: (text or "").encode() for key, text, *_ in corpus}
    count = Counter(text[i:i + length] for text in data.values() for i in range(len(text) - length + 1))
    for r in repeated_bytes.without_repeats(docs, length).collect():
        text = data[r.doc_id]
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, away in zip(text, gone) if not away)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0]) if len(text) else 0
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(text), len(text) - len(kept), spans, kept)


def test_empty_tables(empty):
    assert simhash.near_duplicates(empty, 3, 2).count() == 0
    assert exact_dedup.duplicate_texts(empty).count() == 0
    assert line_dedup.without_repeats(empty).count() == 0
    assert repeated_bytes.without_repeats(empty).count() == 0
