"""The operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm import (
    exact_dedup, hard_negatives, html_text, language, line_dedup, mixing, packing, repeated_bytes, simhash, source_divergence,
    token_files, tokens, url_filter, vector_search,
)
from dimcraft.llm.common import scratch_folder, stored
from dimcraft.sources.tables import read_table

#: Rules for web addresses: host, path and verdict.  The longest one that fits an address decides.
ADDRESS_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                 ("net", "/es/", "block"), ("net", "/fr/", "block")]


def byte_bpe() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens, one row per piece."""
    ids = tokens.encoded(read_table(spark, data_dir, "documents"), byte_bpe())
    lengths = stored(packing.pieces(ids).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                     "pieces")
    return packing.packed(lengths).withColumn("length", F.col("length").cast("long"))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents written as a binary token corpus and described from what its files hold."""
    folder = scratch_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, byte_bpe())
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_dedup.duplicate_texts(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or place, already has."""
    return line_dedup.without_repeats(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mixture(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    found = language.identify(language.document_evidence(read_table(spark, data_dir, "documents")))
    return found.withColumnRenamed("key", "doc_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    found = language.identify(language.page_evidence(read_table(spark, data_dir, "pages")))
    return found.withColumnRenamed("key", "page_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = html_text.extracted(pages, keep=["url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's address is allowed: by the longest fitting rule, else by what its path template is known for."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return url_filter.judged(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are from one another in their terms, and the terms that mark each source."""
    return source_divergence.divergence(read_table(spark, data_dir, "documents"))


def hard_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.  Every seventh label is moved on by one, as an example of noisy labels."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", noisy)
    return hard_negatives.mined(vectors, vectors.where("vec_id % 50 = 0"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur more than once.

    In ``text`` a character of which a cut left only some bytes shows as a replacement character; the hash is of the bytes.
    """
    kept = repeated_bytes.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
