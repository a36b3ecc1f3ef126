"""Repeated runs of lines, in SQL functions only.

A run counts from ``least_words`` words on, over one long line or many short ones.  Every line opens a window: the
shortest run from it that has that many words.  The smallest line hash of a window is its fingerprint, so two
equal windows always share one.  Only windows around a fingerprint that stands at several places are compared.
The windows that end at each line extend the matches to their last line, as those that open there do to the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.llm.common import free_name, stored

#: Words from which on a repeated run is deleted.
LEAST_WORDS = 50
#: All white space, which doesn't count at the ends of a line.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))


def _windows(lines: DataFrame, least_words: int) -> DataFrame:
    """The windows that open and that end at each line: first and last line, fingerprint and content hashes."""
    opening = Window.partitionBy("doc_id").orderBy("before").rangeBetween(0, least_words - 1)
    ending = Window.partitionBy("doc_id").orderBy("after").rangeBetween(1 - least_words, 0)

    def spans(window, side: str):
        return F.struct(
            F.lit(side).alias("side"), F.min("line").over(window).alias("first"), F.max("line").over(window).alias("last"),
            F.sum("words").over(window).alias("total"), F.min(F.struct("hash", "line")).over(window).alias("mark"),
            # Two hashes of the lines in order: together 128 bits.
            F.xxhash64(F.collect_list("hash").over(window)).alias("content"),
            F.xxhash64(F.collect_list("other").over(window)).alias("content2"))

    return (lines.select("doc_id", spans(opening, "opening").alias("o"), spans(ending, "ending").alias("e"))
            .select("doc_id", F.inline(F.array("o", "e"))).where(F.col("total") >= least_words))


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id`` and ``lines``: the numbers, from 0, of the lines that repeat an earlier run.

    Earlier means a smaller ``doc_id``, or further up in the same document.  Lines are compared without white space
    at their ends; lines without words neither match nor break a run, and go with the run they stand in.  Documents without such lines don't appear.
    """
    text = F.split(F.coalesce("text", F.lit("")), "\n")
    words = F.regexp_count(F.col("text"), F.lit(r"\S+"))
    line = F.btrim("text", F.lit(WHITE_SPACE))
    before = Window.partitionBy("doc_id").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = (docs.select("doc_id", F.posexplode(text).alias("line", "text"))
             .select("doc_id", "line", words.cast("long").alias("words"), F.xxhash64(line).alias("hash"),
                     F.xxhash64(F.lit(1), line).alias("other")).where("words > 0")
             .withColumn("after", F.sum("words").over(before)).withColumn("before", F.col("after") - F.col("words")))
    windows = stored(_windows(lines, least_words), "windows")

    # Fingerprints that stand at more than one place; only their windows go on.
    place = F.struct("doc_id", "mark.line")
    marks = (windows.groupBy(F.col("mark.hash").alias("hash")).agg(F.min(place).alias("one"), F.max(place).alias("two"))
             .where("one != two").select("hash"))
    near = windows.withColumn("hash", F.col("mark.hash")).join(marks, "hash", "left_semi")
    # An earlier copy of the same content makes a window repeated; a copy that overlaps it doesn't.
    content = ["side", "content", "content2"]
    firsts = near.groupBy(*content).agg(F.min(F.struct("doc_id", "first", "last")).alias("copy"), F.count("*").alias("n"))
    found = near.join(firsts.where("n > 1"), content).where(
        "doc_id > copy.doc_id or doc_id = copy.doc_id and first > copy.last")
    return (found.select("doc_id", "first", "last").distinct()
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("lines")))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with later copies of repeated runs deleted: all columns, ``text`` changed, and
    ``n_removed`` lines (in place of a column of that name).  Other columns may have any name.

    A document that repeats nothing keeps its text byte for byte, null included; one that is all repetition is left
    with the empty text.  ``doc_id`` is unique and not null.  An empty table gives an empty result.
    """
    gone = free_name(docs, "_lines")

    def kept(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(numbers, lambda number: F.get(lines, number)), "\n")

    # The text is split once, as the only element of an array, and its lines are then looked up by number.
    text = F.get(F.transform(F.array(F.split("text", "\n")), kept), F.lit(0))
    return (docs.join(repeated_lines(docs, least_words).withColumnRenamed("lines", gone), "doc_id", "left")
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(text))
            .withColumn("n_removed", F.coalesce(F.size(gone), F.lit(0)))
            .select(*(name for name in docs.columns if name != "n_removed"), "n_removed"))
