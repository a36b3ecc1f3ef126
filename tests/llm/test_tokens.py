"""Token files, packing and mixing: round trips and their promises."""

import os
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from dimcraft.llm import mixing, packing, token_files, tokens
from dimcraft.llm.common import few_rows, stored
from dimcraft.llm.queries import byte_bpe


@pytest.fixture(scope="module")
def ids(corpus):
    tokenizer = Tokenizer.from_file(byte_bpe())
    return {key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for key, text, *_ in corpus}


def test_names_of_special_tokens_become_those_tokens():
    texts = ["a  <|endoftext|>b c", "<|endoftext|>", "plain text", "x <|endoftext|> y"]
    got = [np.frombuffer(x, "<u4").tolist() for x in tokens.WordEncoder(byte_bpe()).encode(texts)]
    assert got == [x.ids for x in Tokenizer.from_file(byte_bpe()).encode_batch(texts, add_special_tokens=False)]


def test_a_full_word_cache_keeps_the_words_that_came_first():
    encoder = tokens.WordEncoder(byte_bpe())
    encoder.most = 6
    texts = ["x the of and", "x one two the", "x three four the of", "x five  six\n seven "]
    got = [np.frombuffer(encoder.encode([text])[0], "<u4").tolist() for text in texts]
    assert got == [x.ids for x in Tokenizer.from_file(byte_bpe()).encode_batch(texts, add_special_tokens=False)]
    assert {"the", "of", "and"} <= encoder.words.keys() and len(encoder.words) <= 6


def test_texts_are_handed_on_in_groups_of_bounded_size():
    texts = ["a" * 6, None, "b" * 4, "c", "d" * 30, "e"]
    got = list(tokens.groups(pa.array(texts), 10))
    assert got == [(0, ["a" * 6, "", "b" * 4]), (3, ["c"]), (4, ["d" * 30]), (5, ["e"])]


def test_token_files_round_trip(spark, docs, ids):
    folder = tempfile.mkdtemp()
    token_files.write_token_files(docs, folder, byte_bpe(), parts=4)
    at = 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    assert got.keys() == ids.keys()
    for key in sorted(ids):
        assert (got[key].start, np.frombuffer(got[key].ids, "<u4").tolist()) == (at, ids[key])
        at += len(ids[key])
    assert sum(os.path.getsize(f"{folder}/{x}") for x in os.listdir(folder) if x.endswith(".bin")) == 2 * at


def test_large_vocabularies_take_four_bytes(spark, tmp_path):
    # A made-up vocabulary in which all real tokens, single bytes, have high ids.
    letters = sorted(ByteLevel.alphabet())
    vocabulary = {f"unused{i}": i for i in range(70_000)} | {letter: 70_000 + i for i, letter in enumerate(letters)}
    tokenizer = Tokenizer(BPE(vocabulary, []))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "large.json"))
    rows = [(1, "some text"), (2, None), (3, "é 中  x")]
    for folder in (str(tmp_path / "corpus"), f"file://{tmp_path}/other"):
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, str(tmp_path / "large.json"), parts=2)
        got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, folder).collect()}
        assert got == {key: [*tokenizer.encode(text or "").ids, 2] for key, text in rows}


def test_packing_fills_sequences_without_gaps(docs, ids):
    cut = stored(packing.pieces(tokens.encoded(docs, byte_bpe()), 64), "pieces")
    rows = packing.packed(cut, 64).collect()
    whole, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r.doc_id] += [(r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist())]
        filled[r.sequence_id].append((r.offset, r.length))
    for key, parts in whole.items():
        assert [x for _, _, part in sorted(parts) for x in part] == ids[key]
        assert all(len(part) == 64 for piece, _, part in parts if piece)
    for parts in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert whole.keys() == ids.keys()
    joined = packing.sequences(packing.packed(cut, 64)).collect()
    assert sum(len(r.ids) for r in joined) == 4 * sum(map(len, ids.values()))


def test_shares_reach_the_total_and_respect_the_limit():
    sizes = {"a": 10, "b": 1000, "c": 500, None: 0}
    got = mixing.shares(sizes, mixing.cycled_weights(list(sizes)))
    assert got["a"] <= 30 and got[None] == 0 and sum(got.values()) == pytest.approx(1510)


def test_permutations_are_complete():
    for size in (1, 2, 5, 64, 1000):
        got = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(got) == list(range(size))


def test_mix_is_near_its_targets_and_repeats(docs, corpus):
    sizes = stored(mixing.sized(docs), "sizes")
    sources = mixing.plan(sizes, block_words=8)
    rows = mixing.mix(sizes, sources, block_words=8)
    assert sorted(rows.collect()) == sorted(mixing.mix(sizes, sources, block_words=8).collect())
    source = {key: name for key, _, _, name, _ in corpus}
    taken = Counter()
    for r in rows.collect():
        taken[source[r.doc_id]] += r.words
    for r in sources.collect():
        assert abs(taken[r.source] - r.target) <= 0.05 * r.target + 24
    words = Counter()
    more = docs.withColumns({name: F.col("doc_id") for name in ("_all", "_R", "_runs")})
    for r in mixing.mixed_texts(more, rows).collect():
        words[r.source] += len(r.text.split())
        assert r["_all"] == r["_R"] == r["_runs"] == r.doc_id
    assert words == taken


def test_small_sources_reach_their_limit_over_many_shards(spark):
    # Made-up sources: twelve of one block each beside a large one.
    rows = [(i, "word " * 8, f"small{i:02}") for i in range(12)] + [(100 + i, "word " * 80, "zlarge") for i in range(100)]
    sizes = stored(mixing.sized(spark.createDataFrame(rows, "doc_id long, text string, source string")), "sizes")
    mixed = mixing.mix(sizes, mixing.plan(sizes, block_words=8), block_words=8, shard_slots=16).collect()
    taken = Counter(r.doc_id for r in mixed)
    assert [taken[i] for i in range(12)] == [3] * 12
    assert len(mixed) == 1012 and max(Counter(r.shard for r in mixed).values()) <= 16
    assert max(getattr(r, "pass") for r in mixed) < mixing.PASSES


def test_empty_tables(spark, empty):
    assert mixing.mixture(empty).count() == 0
    assert packing.packed(stored(packing.pieces(tokens.encoded(empty, byte_bpe())), "none")).count() == 0
    folder = tempfile.mkdtemp()
    token_files.write_token_files(empty, folder, byte_bpe())
    assert token_files.read_token_files(spark, folder).count() == 0


def test_mixing_broadcasts_the_sources_and_not_the_documents(docs):
    plan = mixing.mixture(docs)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and ("source_number" in line or "_source" in line)]
    assert len(joins) >= 3 and all("BuildRight" in line for line in joins)


def test_few_rows_need_no_python_worker(spark):
    rows = [("a", 1, 0.5), (None, None, 2.0)]
    table = few_rows(spark, rows, "name string, n int, share double")
    assert [tuple(row) for row in table.collect()] == rows and table.schema["n"].dataType.simpleString() == "int"
    assert "ExistingRDD" not in table._jdf.queryExecution().toString()
    assert few_rows(spark, [], "name string, n int").collect() == []
