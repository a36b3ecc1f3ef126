"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but the last return the columns of ``docs``,
and each stage's result is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm import language, line_dedup, mixing, packing, simhash, tokens
from dimcraft.llm.common import stored
from dimcraft.llm.queries import byte_bpe
from dimcraft.sources.tables import read_table

#: Words of a block of the mix; a source that isn't used whole gives runs of at least this length.
MIX_BLOCK_WORDS = 256


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but those listed; the list is stored first, so a short one spares moving the texts."""
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters or in no known language go."""
    found = language.identify(language.document_evidence(docs))
    return _without(docs, found.where("not accepted").withColumnRenamed("key", "doc_id"))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has; those that were nothing else go."""
    kept = line_dedup.without_repeats(docs).where(r"n_removed = 0 or text rlike '\\S'")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    found = simhash.near_duplicates(docs, shingle=3, radius=2)
    return _without(docs, found.where("doc_id != component_id"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights.  A document may appear several times, whole or in runs of words."""
    sizes = stored(mixing.sized(docs), "sizes")
    sources = mixing.plan(sizes, block_words=MIX_BLOCK_WORDS)
    return mixing.mixed_texts(docs, mixing.mix(sizes, sources, block_words=MIX_BLOCK_WORDS))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences: a row for each piece, with its sequence and its offset there."""
    cut = packing.pieces(tokens.encoded(docs, byte_bpe(), frugal=True)).withColumn("piece_id", F.monotonically_increasing_id())
    return packing.packed(stored(cut, "pieces"), keys=("piece_id",)).drop("piece_id")


STAGES = [
    ("language_id", known_language),
    ("line_dedup", distinct_lines),
    ("simhash_near_dedup", distinct_documents),
    ("source_mixing", weighted_sources),
    ("best_fit_packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
