"""Encode documents with a public tokenizer file, one cached encoder per Python worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of the word cache of one Python worker (about 150 bytes each); a full cache keeps the half that came first,
#: which holds the most frequent words.
CACHE_WORDS = 1_200_000
#: Entries where memory matters more than time.
FEW_WORDS = 200_000
#: The id that ends each document.
END_ID = 2
#: Documents handed to the encoder at once, by their total number of characters.
GROUP_CHARS = 1 << 21
#: The same where memory matters more.
FEW_CHARS = 1 << 18

_WORD_START = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" (?!\S)")


class WordEncoder:
    """Byte-level BPE ids of whole texts as little-endian unsigned 32-bit integers (the order of the machines Spark runs on).

    The tokenizer's own split never lets a token reach across a space that a visible character follows,
    so a text's ids are those of its words, each with the space before it.  Frequent words are encoded once.
    Names of special tokens that stand in a text become those tokens, as the tokenizer's own settings say; such a text
    is encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel units
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.most = CACHE_WORDS
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id opens a word: its text starts with the sign that stands for a space.
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it: many are encoded as one text, which is cut where words open."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(" " + word for word in words)],
                                                        add_special_tokens=False)[0].ids, dtype="<u4")
        at = np.flatnonzero(self.opens[ids])
        if len(at) != len(words):  # a word that holds spaces itself
            return self._ids([" " + word for word in words])
        flat, at = ids.tobytes(), [*(at * 4).tolist(), len(ids) * 4]
        return [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = {at for at, text in enumerate(texts) if any(name in text for name in self.special)}
        found = self._by_words(["" if at in whole else text for at, text in enumerate(texts)])
        for at in whole:
            found[at] = self._ids([texts[at]])[0]
        return found

    def _by_words(self, texts: list[str]) -> list[bytes]:
        split = [_WORD_START.split(x) if _SPACE_RUN.search(x) else x.split(" ") for x in texts]
        firsts = self._ids([words.pop(0) for words in split])
        used = set(chain.from_iterable(split))
        new = used.difference(self.words)
        if len(self.words) + len(new) > self.most:
            self.words = dict(islice(self.words.items(), self.most // 2))
            new = used.difference(self.words)
        for words in batched(new, 2000):
            self.words.update(zip(words, self._word_ids(words), strict=True))
        return [first + b"".join(map(self.words.__getitem__, words))
                for first, words in zip(firsts, split, strict=True)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def groups(texts: pa.Array, most: int = GROUP_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of bounded total size, each with the index of its first; null becomes the empty text."""
    start, size, run = 0, 0, []
    for text in texts:
        value = text.as_py() or ""
        if run and size + len(value) > most:
            yield start, run
            start, size, run = start + len(run), 0, []
        run.append(value)
        size += len(value)
    if run:
        yield start, run


def encoded(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", frugal: bool = False) -> DataFrame:
    """``key`` and ``ids``: each document's token ids with the end id, as unsigned 32-bit little-endian bytes.

    A null text counts as empty and yields the end id alone.  ``tokenizer`` is the path of a byte-level BPE
    file that every executor can read.  ``frugal`` encodes fewer texts at once, keeps fewer words and gives memory back when a
    task ends, for jobs whose other steps run in the same workers and need it; it takes about half as long again.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        encoder.most = FEW_WORDS if frugal else CACHE_WORDS
        for batch in batches:
            for start, texts in groups(batch.column(1), FEW_CHARS if frugal else GROUP_CHARS):
                ids = [x + end for x in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(ids)), pa.array(ids, pa.binary())], ["key", "ids"])
        if frugal:
            encoder.words = {}
            pa.default_memory_pool().release_unused()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(encode, f"key {kind}, ids binary").withColumnRenamed("key", key)
