"""Language identification that fuses text with what surrounds it.

For every language the text's likelihood (letter trigrams), the likelihood of the language that the markup
declares, that of the address suffix, and the host's prior are multiplied.  Declarations, suffixes and hosts are
weighed by grouped aggregation over the corpus itself: how often each goes with which language, judged by text
alone.  A host's prior is smoothed by that of its parent domain, which is smoothed by the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimcraft.llm.common import stored

#: Rows of each declared language, about, from which its trigrams are fitted; everything else covers all rows.
SAMPLE_ROWS = 1000
#: Rows of a label in the whole corpus from which on it can be fitted.  In a small corpus LEAST_SHARE of the rows will do.
LEAST_ROWS = 10
LEAST_SHARE = 0.01
#: Trigrams that a text counts as at most; neighbouring trigrams aren't independent evidence.
EVIDENCE = 60
#: Rows that a parent domain or the corpus counts as when it smooths what was seen below it.
STRENGTH = 20.0
#: A language below this probability is rejected.
LEAST_PROBABILITY = 0.5
#: The answer for texts in none of the model's languages.
UNKNOWN = "und"

_GRAMS = 1 << 16
#: Lower-case ASCII letters and all bytes beyond ASCII stand for themselves, all others for a space.
_LETTERS = np.array([b if b >= 128 or chr(b).islower() else 32 for b in range(256)], dtype=np.uint32)


def grams(text: str | None) -> np.ndarray:
    """Hashed letter trigrams of the whole text; runs of other characters count as one space."""
    codes = _LETTERS[np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), dtype=np.uint8)]
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:
        return np.empty(0, dtype=np.uint32)
    mixed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D).astype(np.uint32)
    return mixed >> 16


def evidence(rows: DataFrame, key: str, text: str, declared: Column, host: Column, suffix: Column) -> DataFrame:
    """The columns that the model reads: ``key``, ``text``, ``declared`` (primary subtag), ``host``, ``parent`` and ``suffix``.

    Any of them may be null, which counts as no evidence.  A host's parent is what follows its first dot.
    """
    subtag = F.nullif(F.regexp_extract(F.lower(declared), r"^\s*([a-z]+)", 1), F.lit(""))
    return rows.select(F.col(key).alias("key"), F.col(text).alias("text"), subtag.alias("declared"), host.alias("host"),
                       F.nullif(F.regexp_extract(host, r"\.(.+)$", 1), F.lit("")).alias("parent"), suffix.alias("suffix"))


def fit(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log-probabilities of each trigram, and the logarithm of how many rows declare them.

    Each language is fitted from a bounded sample of its own rows, so a rare one is known as well as a common one.
    The last language is ``UNKNOWN``, for which all trigrams are equally likely; it counts as a label of the fewest rows.
    """
    labelled = rows.where("declared is not null")
    declared = {row["declared"]: row["count"] for row in labelled.groupBy("declared").count().collect()}
    least = min(LEAST_ROWS, LEAST_SHARE * sum(declared.values()))
    names = sorted(name for name, n in declared.items() if n >= least)
    shares = F.map_from_arrays(F.array(*map(F.lit, names)).cast("array<string>"),
                               F.array(*[F.lit(sample_rows / declared[name]) for name in names]).cast("array<double>"))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.try_element_at(shares, F.col("declared")) * 1_000_000
    sample = labelled.where(drawn).select("declared", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total = seen.setdefault(label, np.zeros(_GRAMS, dtype=np.int64))
                total += np.bincount(grams(text), minlength=_GRAMS)
        for label, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"label": [label] * len(used), "gram": used, "n": total[used]})

    counts = sample.mapInArrow(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
    table, at = np.full((len(names) + 1, _GRAMS), 0.1, dtype=np.float32), {name: i for i, name in enumerate(names)}
    for row in counts.toLocalIterator():
        table[at[row["label"]], row["gram"]] += row["n"]
    table /= table.sum(axis=1, keepdims=True)
    return [*names, UNKNOWN], np.log(table, out=table), np.log([*(declared[name] for name in names), max(least, 1)])


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _scored(rows: DataFrame, table: np.ndarray, declared: np.ndarray) -> DataFrame:
    """Replace the text by ``text_score``, a log-likelihood for each language, and ``by_text``, its probabilities.

    The probabilities weigh each language by how often it is declared, so a rare label on texts of a common language
    doesn't take them over.
    """
    model = np.ascontiguousarray(table.T)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, model.shape[1]))
            for at, text in enumerate(batch.column(batch.schema.get_field_index("text"))):
                found = grams(text.as_py())
                if len(found):
                    means = sum(model[found[i:i + 65536]].sum(axis=0, dtype=np.float64)
                                for i in range(0, len(found), 65536)) / len(found)
                    scores[at] = means * min(len(found), EVIDENCE)
            scores = _log_softmax(scores)
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(list(scores)), pa.array(list(np.exp(_log_softmax(scores + declared))))],
                [*(name for name in batch.schema.names if name != "text"), "text_score", "by_text"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(score, f"{kept}, text_score array<double>, by_text array<double>")


def _seen(scored: DataFrame, column: str, size: int) -> DataFrame:
    """How many rows of each value of a column are in which language, judged by text."""
    sums = F.array(*[F.sum(F.get("by_text", F.lit(i))) for i in range(size)])
    return scored.where(F.col(column).isNotNull()).groupBy(column).agg(sums.alias(f"{column}_seen"))


def identify(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``key``, ``language``, ``probability`` and ``accepted`` of each row of ``evidence``.

    A row is rejected if its text has no letters (null and empty texts too), is in no language of the model, or
    stays undecided.  If such a text declares a language too rare to be fitted, nothing speaks against the declaration,
    so it is accepted.  Without any declared language there is no model and every row is rejected.
    """
    languages, table, declared = fit(rows, sample_rows)
    size = len(languages)
    scored = stored(_scored(rows, table, declared), "scores")
    corpus = np.array(scored.agg(*[F.coalesce(F.sum(F.get("by_text", F.lit(i))), F.lit(0.0)) for i in range(size)]).first())
    corpus = corpus + 1.0
    none = F.array_repeat(F.lit(0.0), size)
    for column in ("declared", "suffix", "parent", "host"):
        scored = (scored.join(_seen(scored, column, size), column, "left")
                  .withColumn(f"{column}_seen", F.coalesce(f"{column}_seen", none)))

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def matrix(name: str) -> np.ndarray:
                return np.asarray(batch.column(name).flatten()).reshape(-1, size)

            def seen(column: str) -> np.ndarray:
                """Rows seen with the value in each language, without the row itself."""
                return np.maximum(matrix(f"{column}_seen") - matrix("by_text"), 0)

            scores = matrix("text_score")
            lettered = scores.max(axis=1) > scores.min(axis=1)
            for column in ("declared", "suffix"):
                # Probability of the value in the language, smoothed towards its share of all rows.
                found = seen(column)
                share = found.sum(axis=1, keepdims=True) / corpus.sum()
                known = np.asarray(batch.column(column).is_valid())[:, None]
                scores = scores + known * np.log((found + STRENGTH * share + 1e-3) / (corpus + STRENGTH))
            prior = corpus / corpus.sum()
            for column in ("parent", "host"):
                found = seen(column)
                prior = (found + STRENGTH * prior) / (found.sum(axis=1, keepdims=True) + STRENGTH)
            scores = _log_softmax(scores + np.log(prior))
            best = [languages[i] if known else UNKNOWN for i, known in zip(scores.argmax(axis=1), lettered, strict=True)]
            sure = np.exp(scores.max(axis=1))
            accepted = (sure >= LEAST_PROBABILITY) & (np.array(best) != UNKNOWN)
            for at in np.flatnonzero(~accepted & lettered):
                label = batch.column("declared")[at].as_py()
                if label is not None and label not in languages:
                    best[at], accepted[at] = label, True
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(best, pa.string()), pa.array(sure), pa.array(accepted)],
                                             ["key", "language", "probability", "accepted"])

    key = rows.schema["key"].dataType.simpleString()
    return scored.mapInArrow(fuse, f"key {key}, language string, probability double, accepted boolean")


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents declare a language in ``lang``; their ``source`` plays the host, and they have no address."""
    return evidence(docs, "doc_id", "text", F.col("lang"), F.col("source"), F.lit(None).cast("string"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages declare a language in their html element; host and suffix come from the address."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.nullif(host, F.lit(""))
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    return evidence(pages.withColumn("_text", F.regexp_replace("html", hidden, " ")), "page_id", "_text", declared, host,
                    F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")))
