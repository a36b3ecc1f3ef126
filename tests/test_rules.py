"""Rules found in data, against a plain search over all sets of columns."""

from itertools import combinations

from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators import rules
from dimcraft.plans import checks
from dimcraft.sources.tables import read_table


def plain_rules(names, rows, old):
    """All minimal rules of the old rows with their breaches, from the definitions."""
    rows = [dict(zip(names, row)) for row in set(rows)]
    before = [row for row in rows if old(row)]
    value = lambda row, columns: tuple(row[c] for c in columns)
    sets = [s for size in range(4) for s in combinations(sorted(names), size)]
    unique = {s for s in sets if len({value(r, s) for r in before}) == len(before)}
    holds = {(s, a) for s in sets for a in names if a not in s and len({value(r, s) for r in before}) == len({value(r, (*s, a)) for r in before})}
    parts = lambda s, whole: [p for size in range(len(s) + whole) for p in combinations(s, size)]
    found = [("unique", s, None, tuple(sorted(names))) for s in unique if not any(p in unique for p in parts(s, 0))]
    found += [("determines", s, a, (a,)) for s, a in holds
              if not any((p, a) in holds for p in parts(s, 0)) and not any(p in unique for p in parts(s, 1))]
    out = set()
    for rule, s, a, other in found:
        seen = {}
        for row in rows:
            seen.setdefault(value(row, s), set()).add(value(row, other))
        out.add((rule, s, a, sum(len(others) > 1 for others in seen.values())))
    return out


def as_set(df):
    return {(r.rule, tuple(r.columns), r.determined, r.breaches) for r in df.collect()}


def test_planted_rules_and_their_breaches(spark):
    # Made-up rows: id and (day, slot) identify them, zip determines town, and kind never varies until new rows break all this.
    rows = [(i, i // 10, i % 10, 70000 + i % 7, f"town{i % 7 % 5}", "k", None if i % 3 else "x") for i in range(200)]
    rows += [(5, 900, 1, 70001, "other", "new", None), (900, 3, 3, 70002, "town2", "k", "x")]
    rows += rows[:20]
    names = ["id", "day", "slot", "zip", "town", "kind", "note"]
    table = spark.createDataFrame(rows, "id long, day int, slot int, zip int, town string, kind string, note string")
    got = as_set(rules.discovered(table, F.col("id").between(0, 899) & (F.col("day") < 900)))
    assert got == plain_rules(names, rows, lambda r: r["id"] < 900 and r["day"] < 900)
    assert {("unique", ("id",), None, 1), ("unique", ("day", "slot"), None, 1), ("determines", ("zip",), "town", 1),
            ("determines", (), "kind", 1)} <= got


def test_rules_of_tiny_tables(spark):
    schema = "a int, b string"
    for rows in ([], [(1, None)], [(1, None), (None, "1"), (1, "1")], [(1, "x"), (2, "x")]):
        got = as_set(rules.discovered(spark.createDataFrame(rows, schema), F.lit(True)))
        assert got == plain_rules(["a", "b"], rows, lambda r: True), rows


def test_rules_of_landed_tables(spark, sf001):
    got = checks.discover_data_rules(spark, sf001)
    for name, ts in (("payroll_facts", "payroll_ts"), ("position_events", "_de_ingested_datetime")):
        table = read_table(spark, sf001, name)
        table = table.withColumn("_old", F.col(ts) < C.ts_lit("2024-12-01 00:00:00"))
        rows = [tuple(r)[:-1] for r in table.collect()]
        old = {tuple(r)[:-1] for r in table.collect() if r["_old"]}
        names = table.columns[:-1]
        want = plain_rules(names, rows, lambda r: tuple(r[c] for c in names) in old)
        assert as_set(got.filter(F.col("table_name") == name)) == want
