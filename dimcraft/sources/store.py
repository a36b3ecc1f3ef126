"""A folder of tables, each a series of immutable Parquet versions.

Parquet has no MERGE, and overwriting a path that the same plan reads empties
it.  So every write of a table goes to a fresh version folder and becomes
visible only when a commit, a small text file, follows the successful write.  Every read takes the version that is newest at that time, so
long-running jobs see each other's work.  A failed write leaves the previous
version, and the bookmark stored with it, in force, so a rerun starts from the
same state.  Writers of different tables, or of one, never touch each other's
files; of two versions of one table the later one counts.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.functions import columns as C
from dimcraft.session import scratch_path

class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/_commits/{name}"

    def write(self, name: str, df: DataFrame, *, cluster_by: tuple[str, ...] = (),
              partition_by: tuple[str, ...] = (), bookmark: datetime | None = None,
              batch_id: int | None = None, stream_id: str | None = None, colocated: bool = False,
              most_rows: int | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return a reader of it.

        ``cluster_by`` shuffles by its first column and sorts by all of them,
        so each key's rows sit together and Parquet min/max statistics skip row
        groups on key lookups.  The shuffle is a rebalance: adaptive execution
        splits a partition that a hot key makes oversized and merges small
        ones, and no sampling pass recomputes the plan (as a range partitioning
        would).  ``partition_by`` lays the table out in folders.  ``colocated`` rows
        already sit together and aren't shuffled again.  ``most_rows`` bounds the rows of a file.
        """
        now = datetime.now(timezone.utc)
        version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        out = df
        if cluster_by and colocated:
            out = out.sortWithinPartitions(*cluster_by)
        elif cluster_by:
            out = out.hint("rebalance", cluster_by[0]).sortWithinPartitions(*cluster_by)
        elif partition_by and not colocated:
            # Few files per partition value; adaptive execution splits an oversized value.
            out = out.hint("rebalance", *partition_by)
        writer = out.write.mode("errorifexists").option("maxRecordsPerFile", most_rows or 0)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._commit(name, version, {"path": path, "schema": df.schema.jsonValue(), "batch_id": batch_id, "stream_id": stream_id,
                                     "bookmark": bookmark and C.utc(bookmark).isoformat()})
        return self._reader(path, df.schema)

    def _commit(self, name: str, version: str, entry: dict) -> None:
        """Write the commit under a hidden name first: it counts once it is complete and renamed."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        hidden, final = (hadoop.Path(self._log_path(name), f"{prefix}{version}.json") for prefix in ("_", ""))
        files = final.getFileSystem(self.spark._jsc.hadoopConfiguration())
        stream = files.create(hidden)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
        if not files.rename(hidden, final):
            raise OSError(f"could not commit {final.toString()}")

    def _head(self, name: str, back: int = 0) -> dict | None:
        """The newest commit of a table, or the one ``back`` commits before it; no Spark job is needed to read it."""
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self._log_path(name))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        commits = [status.getPath() for status in files.listStatus(folder)]
        # Names start with the time of the write.
        commits = sorted((path for path in commits if not path.getName().startswith("_")), key=lambda path: path.getName(), reverse=True)
        if back >= len(commits):
            return None
        stream = files.open(commits[back])
        entry = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
        return entry

    def _reader(self, path: str, schema: T.StructType) -> DataFrame:
        # Partition columns come back last from a folder layout; restore the written order.
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def exists(self, name: str) -> bool:
        return self._head(name) is not None

    def read(self, name: str, back: int = 0) -> DataFrame | None:
        """The newest version of a table, or the one ``back`` versions before it; None if there is none."""
        head = self._head(name, back)
        return None if head is None else self._reader(head["path"], T.StructType.fromJson(head["schema"]))

    def bookmark(self, name: str) -> datetime | None:
        head = self._head(name)
        return None if head is None or head["bookmark"] is None else datetime.fromisoformat(head["bookmark"])

    def last_batch(self, name: str, stream_id: str) -> int | None:
        """The batch of this stream that produced the newest version; None if something else did."""
        head = self._head(name)
        return head["batch_id"] if head is not None and head["stream_id"] == stream_id else None


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage of iterative jobs, so a lost executor recomputes from the
    written files instead of from the first iteration.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """``df`` with a broadcast hint when a count proves it has at most ``max_rows`` rows.

    Returns the frame and whether it was hinted; beyond the bound the caller's
    joins stay shuffle joins.  Count a materialized frame, so that the count
    does not recompute it.
    """
    small = df.count() <= max_rows
    return (F.broadcast(df) if small else df), small
