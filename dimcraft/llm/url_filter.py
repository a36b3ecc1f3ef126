"""Judge web addresses by rules and, where none fits, by path templates learned from labelled addresses.

The paths of a host form a tree.  Segments that vary, such as numbers and titles, become wildcards, so that many paths
share one template.  A branch whose share of unwanted addresses doesn't differ from that of the branch above it is
merged with it; the others are smoothed towards it.  Templates that are nearly all unwanted are rejected.

All of it runs on distinct pairs of host and path.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimcraft.llm.common import stored

#: Different values from which on a segment of a host's paths varies, and the share of its addresses from which on one
#: of those values still counts as a fixed name.
MOST_BRANCHES = 20
FIXED_SHARE = 0.05
#: Labelled addresses that the branch above counts as, and standard errors by which a branch must differ to stand alone.
STRENGTH = 4.0
DIFFERENCE = 2.0
#: Share of unwanted addresses from which on a template is rejected.
REJECTED = 0.9


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``, in lower case, and the path after it.

    Both are empty for null and for text without ``://``.
    """
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict``: the longest rule that fits each of the distinct ``addresses``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains if the address's path starts
    with its own.  Of equally long rules the one with the longer host wins.  Addresses without a rule have no row.
    Candidates are looked up by equality, so many rules of one host cost an address no more than their different lengths.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").distinct()
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).scalar()
    hosts = F.expr(r"transform(sequence(1, least(size(split(host, '\\.')), labels)), n -> substring_index(host, '.', -n))")
    found = (addresses.select("host", "path", labels.alias("labels")).select("host", "path", F.explode(hosts).alias("rule_host"))
             .join(lengths, "rule_host")
             .select("host", "path", "rule_host", F.explode("lengths").alias("n")).where("n <= length(path)")
             .withColumn("rule_path", F.expr("substring(path, 1, n)"))
             .join(rules, ["rule_host", "rule_path"]))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("h"), rule.alias("rule"), "verdict"))
    return found.groupBy("host", "path").agg(best.alias("_best")).select("host", "path", "_best.rule", "_best.verdict")


def templates(addresses: DataFrame) -> DataFrame:
    """``host``, ``shape`` (the path's segments, numbers as ``#``), ``template`` (varying segments as ``*``), ``unwanted`` and ``labelled``.

    ``addresses`` has ``host``, ``shape``, ``rows`` and the two counts of labelled rows.
    """
    shapes = stored(addresses.groupBy("host", "shape").agg(*[F.sum(c).alias(c) for c in ("rows", "unwanted", "labelled")]), "shapes")
    values = (shapes.select("host", "rows", F.posexplode("shape").alias("at", "value"))
              .groupBy("host", "at", "value").agg(F.sum("rows").alias("rows")))
    varying = (values.groupBy("host", "at").agg(F.count("*").alias("values"), F.sum("rows").alias("all"))
               .where(F.col("values") > MOST_BRANCHES))
    # At most 1 / FIXED_SHARE values are fixed at each place.
    fixed = F.collect_list(F.when(F.col("rows") >= F.col("all") * FIXED_SHARE, F.col("value")))
    hosts = (values.join(varying, ["host", "at"]).groupBy("host", "at").agg(fixed.alias("fixed"))
             .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("at", "fixed"))).alias("varying")))

    def general(value: Column, at: Column) -> Column:
        names = F.try_element_at("varying", at)
        return F.when(names.isNotNull() & ~F.array_contains(names, value), F.lit("*")).otherwise(value)

    return shapes.join(hosts, "host", "left").select("host", "shape", F.transform("shape", general).alias("template"),
                                                     "unwanted", "labelled")


def purities(found: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``purity``, the smoothed share of unwanted addresses, of every template with labelled ones."""
    seen = stored(found.groupBy("host", "template").agg(F.sum("unwanted").alias("unwanted"), F.sum("labelled").alias("labelled"))
                  .where("labelled > 0").withColumn("leaf", F.xxhash64("template")), "templates")
    # Every branch that a template lies on, from the host down.
    branches = F.transform(F.sequence(F.lit(0), F.size("template")), lambda n: F.xxhash64(n, F.slice("template", F.lit(1), n)))
    lies = seen.select("host", "leaf", "unwanted", "labelled", F.posexplode(branches).alias("level", "branch"))
    counts = lies.groupBy("host", "branch").agg(F.sum("unwanted").alias("bad"), F.sum("labelled").alias("n"))
    line = F.sort_array(F.collect_list(F.struct("level", "bad", "n"))).alias("line")
    lines = lies.select("host", "leaf", "level", "branch").join(counts, ["host", "branch"]).groupBy("host", "leaf").agg(line)
    start = seen.agg((F.sum("unwanted") + 1) / (F.sum("labelled") + 2)).scalar()

    def below(above: Column, branch: Column) -> Column:
        apart = F.abs(branch["bad"] / branch["n"] - above) > DIFFERENCE * F.sqrt(above * (1 - above) / branch["n"])
        return F.when(apart, (branch["bad"] + STRENGTH * above) / (branch["n"] + STRENGTH)).otherwise(above)

    return (seen.join(lines, ["host", "leaf"]).withColumn("start", start)
            .select("host", "template", F.aggregate("line", F.col("start"), below).alias("purity")))


def judged(pages: DataFrame, rules: DataFrame, url: str = "url", unwanted: str | None = None) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (``allow`` or ``block``).

    A fitting rule decides.  Otherwise the address is blocked if its template is nearly all unwanted.  Templates are learned
    from the addresses that rules decide and from the boolean column ``unwanted``, if one is named, which counts before the
    rules.  A template without any labelled address is allowed; its ``purity`` is null.  Null addresses and text that isn't
    an address have an empty host and path, which no rule fits.  Columns of ``pages`` with the new names are replaced.
    """
    host, path = host_and_path(F.col(url))
    new = ("host", "path", "rule", "template", "purity", "verdict")
    label = F.col(unwanted).cast("int") if unwanted else F.lit(None).cast("int")
    addresses = (pages.select(host.alias("host"), path.alias("path"), label.alias("label")).groupBy("host", "path")
                 .agg(F.count("*").alias("rows"), F.count("label").alias("told"), F.coalesce(F.sum("label"), F.lit(0)).alias("bad")))
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    addresses = stored(addresses.withColumn("shape", F.transform(segments, lambda x: F.regexp_replace(x, "[0-9]+", "#"))), "addresses")
    ruled = addresses.join(fitting_rules(addresses, rules), ["host", "path"], "left")
    by_rule = F.when(F.col("verdict").isNotNull(), F.col("rows") - F.col("told")).otherwise(F.lit(0))
    ruled = stored(ruled.withColumns({
        "unwanted": F.col("bad") + F.when(F.col("verdict") == "block", by_rule).otherwise(F.lit(0)), "labelled": F.col("told") + by_rule}), "ruled")
    found = stored(templates(ruled), "general")
    verdicts = found.join(purities(found), ["host", "template"], "left").select(
        "host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")
    learned = F.when(F.col("purity") >= REJECTED, F.lit("block")).otherwise(F.lit("allow"))
    known = ruled.join(verdicts, ["host", "shape"]).select(
        "host", "path", "rule", "template", "purity", F.coalesce("verdict", learned).alias("verdict"))
    rows = pages.select(*[c for c in pages.columns if c not in new], host.alias("host"), path.alias("path"))
    return rows.join(known, ["host", "path"])
