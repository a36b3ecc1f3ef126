"""Exact duplicates by chunk recipes, in SQL functions only.

A text is cut where its content says so, and is then described by the ordered list of its chunks' identifiers.
Texts are compared by these short lists, so long documents don't move between machines to be compared.  An
identifier is a 64-bit hash that has been verified: each distinct chunk is kept once, and a hash that stands for
two different chunks is found there.  Documents with such a chunk are compared by their SHA-256 as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimcraft.llm.common import SPACE, stored

#: A chunk ends with the first of these letters after CHUNK_LEAST characters, or else after CHUNK_MOST.
CHUNK_ENDS = "aeinorst"
CHUNK_LEAST = 1000
CHUNK_MOST = 4000


def normalized(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", "")


def chunks(text: Column) -> Column:
    """The text's content-defined chunks, in order; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{{CHUNK_LEAST},{CHUNK_MOST}}}?[{CHUNK_ENDS}]|.{{1,{CHUNK_MOST}}}"), F.lit(0))


def duplicate_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after ASCII white space is deleted; null counts as empty.  Of equal texts the
    one with the most code points stays, the smallest ``doc_id`` among equals.  ``doc_id`` is unique and not null.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
                        normalized(F.col(text)).alias("text"))
    # A UDF-free chunk store: each distinct chunk once, reduced where it is read before anything moves.
    cut = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    store = cut.groupBy(F.xxhash64("chunk").alias("chunk_id"), "chunk").agg(F.lit(1).alias("one"))
    shared = stored(store.groupBy("chunk_id").agg(F.count("*").alias("texts")).where("texts > 1").select("chunk_id"), "shared")

    recipes = stored(texts.select(
        "doc_id", "n_chars", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda chunk: F.xxhash64(chunk)).alias("recipe")), "recipes")
    unsure = (recipes.select("doc_id", F.explode("recipe").alias("chunk_id")).join(shared, "chunk_id", "left_semi")
              .select("doc_id").distinct().withColumn("unsure", F.lit(True)))
    described = recipes.join(unsure, "doc_id", "left").withColumn(
        "exact", F.when(F.col("unsure"), F.col("text_sha256")).otherwise("")).drop("unsure")

    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("least")))
    groups = (described.groupBy("recipe", "exact").agg(F.count("*").alias("group_size"), best.alias("best"))
              .select("recipe", "exact", "group_size", (-F.col("best.least")).alias("keep_id")))
    return (described.join(groups, ["recipe", "exact"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))
