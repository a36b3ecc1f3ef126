"""Append-only staging of landed files, partitioned by ingest date.

Each load reads only files that no earlier load took (a small log of loaded
file paths lives beside the table), enforces the declared schema, adds
``ingest_date`` (UTC date of the ingest time, the partition column that
lookback reads prune on) and appends.  Every load writes to a folder of its
own, which counts only once the log of loads names it: a load that breaks off
halfway adds no row, and its retry adds each row once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.functions import columns as C

_FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("load_id", T.StringType())])


def use_micros_timestamps(spark: SparkSession) -> None:
    """Parquet timestamps as INT64 microsecond instants (not INT96), so row groups can be skipped on time."""
    if spark.conf.get("spark.sql.parquet.outputTimestampType") != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


class Staging:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, ingest_col: str = "_de_ingested_datetime"):
        self.spark, self.root, self.schema, self.ingest_col = spark, root.rstrip("/"), schema, ingest_col

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    @property
    def files_path(self) -> str:
        return f"{self.root}/_loaded_files"

    def _loaded(self) -> DataFrame:
        try:
            return self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.files_path}/*")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], _FILES_SCHEMA)
            raise

    def with_ingest_date(self, df: DataFrame) -> DataFrame:
        return df.withColumn("ingest_date", C.utc_date(self.ingest_col))

    def load(self, landed_path: str) -> int:
        """Append the rows of files under ``landed_path`` not loaded before; returns the count of new files."""
        listing = self.spark.read.schema(self.schema).parquet(landed_path).inputFiles()
        files = self.spark.createDataFrame([(p,) for p in listing], "path string")
        new = [r["path"] for r in files.join(self._loaded(), "path", "left_anti").collect()]
        if not new:
            return 0
        use_micros_timestamps(self.spark)
        rows = self.with_ingest_date(self.spark.read.schema(self.schema).parquet(*new))
        self._write(rows, new)
        return len(new)

    def append(self, rows: DataFrame) -> None:
        """Append already-derived rows (e.g. accepted canonical events)."""
        use_micros_timestamps(self.spark)
        self._write(self.with_ingest_date(rows), [None])

    def _write(self, rows: DataFrame, files: list[str | None]) -> None:
        load_id = uuid.uuid4().hex
        # Few files per ingest date; adaptive execution splits an oversized date.
        rows.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(f"{self.table_path}/load_id={load_id}")
        self.spark.createDataFrame([(path, load_id) for path in files], _FILES_SCHEMA).coalesce(1) \
            .write.parquet(f"{self.files_path}/{load_id}")

    def read(self) -> DataFrame:
        """The rows of all complete loads; filters on ``ingest_date`` prune folders."""
        schema = T.StructType([*self.schema.fields, T.StructField("load_id", T.StringType()),
                               T.StructField("ingest_date", T.DateType())])
        loads = [row["load_id"] for row in self._loaded().select("load_id").distinct().collect()]
        if not loads:
            return self.spark.createDataFrame([], schema).drop("load_id")
        return self.spark.read.schema(schema).parquet(self.table_path).where(F.col("load_id").isin(loads)).drop("load_id")
