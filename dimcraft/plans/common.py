"""Shared pieces of the report jobs: readers and the stores they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dimcraft.session import warehouse_root
from dimcraft.sources.store import TableStore
from dimcraft.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_events")


def sparse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_events_sparse")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_events")


def store(spark: SparkSession, warehouse: str | None = None) -> TableStore:
    """The shared store of published tables."""
    return TableStore(spark, warehouse or warehouse_root(spark))


def run_store(spark: SparkSession, name: str, warehouse: str | None = None) -> TableStore:
    """A store of its own for one job run that replays a schedule from an empty state."""
    root = warehouse or warehouse_root(spark)
    return TableStore(spark, f"{root}/runs/{name}-{uuid.uuid4().hex[:12]}")
