"""The same person in several systems: match records by phone, home and name, and keep the best of each detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import normalize as N
from dimcraft.operators.graphs import components
from dimcraft.operators.ingest import dial_codes, phone_columns, state_lookup
from dimcraft.sources.store import materialize


def standardized(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Records with ``name``, ``phone_e164``, ``street_norm``, ``city_norm``, ``state_code`` and ``postal_code5``; NULL where unusable."""
    name = F.nullif(F.trim(F.regexp_replace("full_name", r"\s+", " ")), F.lit(""))
    states = records.withColumn("_s", F.upper(F.trim("state"))).join(state_lookup(codes), "_s", "left").drop("_s")
    return states.withColumns({
        "name": name, "phone_e164": phone_columns(F.col("phone"), dial_codes(codes))[0], "street_norm": N.street(F.col("street")),
        "city_norm": N.collapse_upper(F.col("city")), "postal_code5": N.postal_code5(F.col("postal_code"))})


def links(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Edges ``a`` and ``b`` that join records with a common phone or home whose names differ by one character at most.

    No pairs are formed within a phone or home, however many records share it.  Equal names link to their first record.
    Names that are equal but for the character at one place agree once it is left out, and a name with one character more
    becomes the other when that one is left out, so both are found by equality.  Linking each group of such names to its
    first record gives the same persons as all pairs would.
    """
    home = F.when((F.col("street_norm") != "") & (F.col("postal_code5") != ""), F.concat_ws("\n", "street_norm", "postal_code5"))
    shared = F.explode(F.array_compact(F.array("phone_e164", home))).alias("place")
    entries = materialize(records.filter("name is not null").select(F.col(key).alias("id"), F.lower("name").alias("name"), shared),
                          records.sparkSession, "entries")
    names = materialize(entries.groupBy("place", "name").agg(F.min("id").alias("first")), records.sparkSession, "names")
    equal = entries.join(names, ["place", "name"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    without = lambda at: F.concat(F.substring("name", F.lit(1), at - 1), F.substr("name", at + 1))
    shorter = (names.select("place", "first", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
               .select("place", "first", "at", without(F.col("at")).alias("name")))
    # At most one name for each character that can stand at the place.
    group = Window.partitionBy("place", "name", "at")
    replaced = shorter.select(F.col("first").alias("a"), F.min("first").over(group).alias("b"))
    inserted = shorter.join(names.withColumnRenamed("first", "b"), ["place", "name"]).select(F.col("first").alias("a"), "b")
    return equal.unionByName(replaced).unionByName(inserted).filter("a != b")


def matched(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Standardized records with ``person_id``, the smallest key that any chain of links reaches."""
    found = components(links(records, key)).select(F.col("node").alias(key), "component")
    return records.join(found, key, "left").withColumn("person_id", F.coalesce("component", key)).drop("component")


def person_counts(people: DataFrame, source: str = "source_system") -> DataFrame:
    """Each record with the number of records and of source systems of its person."""
    counts = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_records"), F.countDistinct(source).alias("person_systems"))
    return people.join(counts, "person_id")


def best_details(people: DataFrame, key: str = "record_id", source: str = "source_system", updated: str = "updated_at") -> DataFrame:
    """One row per person: the newest usable name, phone and whole address, the systems that hold them and the number of records."""
    def newest(usable: Column, *values: str) -> Column:
        return F.max(F.when(usable, F.struct(updated, key, F.struct(*values).alias("_value"))))["_value"]
    address = ["street_norm", "city_norm", "state_code", "postal_code5"]
    best = people.groupBy("person_id").agg(
        newest(F.col("name").isNotNull(), "name").alias("_name"), newest(F.col("phone_e164").isNotNull(), "phone_e164").alias("_phone"),
        newest(F.col("state_code").isNotNull() & F.col("postal_code5").isNotNull(), *address).alias("_home"),
        F.sort_array(F.collect_set(source)).alias("source_systems"), F.count(F.lit(1)).alias("records"))
    return best.select("person_id", F.col("_name.name").alias("full_name"), F.col("_phone.phone_e164"), *[F.col(f"_home.{c}") for c in address],
                       "source_systems", "records")
