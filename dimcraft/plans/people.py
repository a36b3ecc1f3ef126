"""Jobs over the HR systems' records of people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimcraft.operators import people
from dimcraft.plans import common
from dimcraft.sources.store import materialize
from dimcraft.sources.tables import read_table


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    records = people.standardized(read_table(spark, data_dir, "person_records"), read_table(spark, data_dir, "reference_codes"))
    return materialize(people.matched(materialize(records, spark, "standard-records")), spark, "matched-records")


def match_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every HR system with the person it belongs to."""
    return people.person_counts(_people(spark, data_dir)).select(
        "record_id", "source_system", "person_id", "person_records", "person_systems")


def people_master(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One clean record per person, with each detail's newest usable value; written as a table."""
    return common.store(spark, warehouse).write("people_master", people.best_details(_people(spark, data_dir)), cluster_by=("person_id",))
