"""Helpers shared by the training-data operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dimcraft.session import scratch_path

#: ASCII white space as a regular-expression class body: space and the controls from tab to carriage return.
SPACE = r"\x20\x09-\x0D"
#: Buckets of the two-level running total; each is one small window group.
BUCKET_BITS = 10


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder on shared storage that the file system removes when the application ends."""
    folder = scratch_path(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to shared storage and read back, so that later steps don't repeat the work.

    A lost executor costs a re-read, not a recomputation of everything before.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from the driver's rows, sent as Arrow data.

    Plain rows would pass through Python workers of their own on the executors, which keep their memory for a while.
    """
    fields = to_arrow_schema(T.StructType.fromDDL(schema))
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    table = pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(columns, fields, strict=True)], schema=fields)
    return spark.createDataFrame(table, T.StructType.fromDDL(schema))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has such a column already; for columns that exist only on the way."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hash_bucket(key: Column) -> Column:
    """A bucket number whose order agrees with the order of the key's hash."""
    return F.shiftright(F.xxhash64(key), 64 - BUCKET_BITS)


def running_total(df: DataFrame, group: str, key: str, value: Column, out: str) -> DataFrame:
    """Add to each row the sum of ``value`` over the rows of its group that come before it.

    The order within a group is that of the key's hash.  Bucket sums come first and give each bucket
    its base, so no task sorts a whole group, however large.
    """
    rows = df.withColumns({"_bucket": hash_bucket(F.col(key)), "_value": value, "_group": F.struct(group)})
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy("_group", "_bucket").agg(F.sum("_value").alias("_sum"))
             .withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    inside = (Window.partitionBy("_group", "_bucket").orderBy(F.xxhash64(key), key)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(bases, ["_group", "_bucket"])
            .withColumn(out, F.col("_base") + F.col("_inside"))
            .drop("_group", "_bucket", "_value", "_base", "_inside"))


def components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """Connected components of an undirected graph: columns ``node`` and ``component`` (its smallest node).

    ``edges`` has long columns ``a`` and ``b``.  Large-star and small-star steps alternate until nothing
    changes; each round's edges are stored, none pass through the driver.  Nodes without an edge to
    another node don't appear.
    """
    edges = stored(_ordered(edges), "edges")
    before = _digest(edges)
    for _ in range(rounds):
        # Large star: every larger neighbour of a node points to the node's smallest neighbour.
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        edges = _star(both, keep_smaller=False)
        # Small star: smaller neighbours of a node, and the node, point to the smallest of them.
        edges = stored(_star(edges, keep_smaller=True), "edges")
        after = _digest(edges)
        if after == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = after
    raise RuntimeError(f"components did not settle in {rounds} rounds")


def _ordered(edges: DataFrame) -> DataFrame:
    return (edges.where("a != b")
            .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())


def _star(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link each node's smaller neighbours and itself, or its larger neighbours, to the smallest node around it."""
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    moved = edges.join(least, "high")
    links = (moved.where("low != least" if keep_smaller else "low > high")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    if keep_smaller:
        links = links.union(least.select("high", F.col("least").alias("low")))
    return links.distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
