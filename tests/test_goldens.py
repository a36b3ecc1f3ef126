"""The documented sample outputs and the edge-case feed, on the library's operators."""

from datetime import datetime

from fixtures import EDGE_FEED, FULL_SAMPLE, SPARSE_SAMPLE, day, events_df, t

from dimcraft.operators import scd1, scd2, serve
from dimcraft.spec import EMPLOYEE, EMPLOYEE_SPARSE


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def naive(d):
    return d.replace(tzinfo=None) if isinstance(d, datetime) else d


def test_scd1_full_sample(spark):
    dim = scd1.current_state(events_df(spark, FULL_SAMPLE), EMPLOYEE)
    got = rows(dim, ["employee_id", "full_name", "department", "salary", "is_active", "last_source_operation"])
    assert got == [(101, "Alice Johnson", "Platform", 95000, True, "update"),
                   (102, "Bob Smith", "Marketing", 72000, True, "update")]
    assert rows(serve.top_by(dim, "employee_id", "salary", ["salary"]), ["employee_id", "salary"]) == [(101, 95000)]
    assert rows(serve.current_value(dim, "employee_id", 102, ["salary"]), ["salary"]) == [(72000,)]


def test_scd1_sparse_sample(spark):
    dim = scd1.current_state_sparse(events_df(spark, SPARSE_SAMPLE, sparse=True), EMPLOYEE_SPARSE)
    got = rows(dim, ["employee_id", "full_name", "department", "salary", "is_active"])
    assert got == [(101, "Alice Johnson", "Platform", 95000, True), (102, "Bob Smith", "Marketing", 65000, True)]


def test_scd2_full_sample(spark):
    hist = scd2.history(events_df(spark, FULL_SAMPLE), EMPLOYEE)
    got = rows(hist, ["employee_id", "department", "salary", "valid_from", "valid_to", "is_current"])
    want = [
        (101, "Engineering", 75000, t("2024-01-10 09:00"), t("2024-02-15 14:00"), False),
        (101, "Engineering", 85000, t("2024-02-15 14:00"), t("2024-03-01 08:00"), False),
        (101, "Platform", 95000, t("2024-03-20 11:00"), None, True),
        (102, "Sales", 65000, t("2024-01-12 10:00"), t("2024-04-05 16:00"), False),
        (102, "Marketing", 72000, t("2024-04-05 16:00"), None, True),
    ]
    assert got == sorted(tuple(naive(x) for x in w) for w in want)
    at = serve.value_as_of(hist, "employee_id", 102, t("2024-01-12 15:00"), ["salary"])
    assert rows(at, ["salary"]) == [(65000,)]
    first = serve.first_version(hist, "employee_id", ["department"]).filter("employee_id = 101")
    assert rows(first, ["department"]) == [("Engineering",)]


EDGE_SCD1 = {
    1: ("Ann", "Ops", 10, True), 2: ("Ben", "Law", 30, True), 3: ("Cy", "Ops", 10, True),
    4: ("Di", "Ops", 10, False), 5: ("Ed", "Ops", 10, True), 6: ("Flo", "Ops", 20, True),
    7: ("Gus", "Law", 20, True), 8: ("Hal", "Ops", 20, False), 9: ("Ivy", "Ops", 20, True),
    10: (None, None, None, False), 11: ("Jo", "Ops", 20, True), 12: ("Kit", "Ops", 20, False),
}

EDGE_SCD2 = {
    1: [("Ops", 10, 1, None)], 2: [("Ops", 10, 1, 3), ("Law", 10, 3, 5), ("Law", 30, 5, None)],
    3: [("Ops", 10, 1, None)], 4: [("Ops", 10, 1, 4)], 5: [("Ops", 10, 1, 3), ("Ops", 10, 5, None)],
    6: [("Ops", 10, 1, 3), ("Ops", 20, 3, None)], 7: [("Ops", 10, 1, 3), ("Ops", 20, 3, 3), ("Law", 20, 3, None)],
    8: [("Ops", 10, 1, 3), ("Ops", 20, 3, None)], 9: [("Ops", 20, 1, 1), ("Ops", 10, 1, None)],
    11: [("Ops", 10, 1, 3), ("Ops", 20, 3, None)], 12: [("Ops", 10, 1, 3), ("Ops", 20, 3, None)],
}


def test_edge_feed_current(spark):
    dim = scd1.current_state_sparse(events_df(spark, EDGE_FEED, sparse=True), EMPLOYEE_SPARSE)
    got = {r["employee_id"]: (r["full_name"], r["department"], r["salary"], r["is_active"]) for r in dim.collect()}
    assert got == EDGE_SCD1


def test_edge_feed_history(spark):
    hist = scd2.history(events_df(spark, EDGE_FEED, sparse=True), EMPLOYEE_SPARSE)
    got: dict = {}
    for r in hist.orderBy("employee_id", "valid_from", "valid_to").collect():
        vt = None if r["valid_to"] is None else r["valid_to"].day
        got.setdefault(r["employee_id"], []).append((r["department"], r["salary"], r["valid_from"].day, vt))
    want = {k: sorted(v, key=lambda x: (x[2], x[3] if x[3] is not None else 99)) for k, v in EDGE_SCD2.items()}
    assert {k: sorted(v, key=lambda x: (x[2], x[3] if x[3] is not None else 99)) for k, v in got.items()} == want


def test_edge_feed_as_of_roster_keeps_later_deleted(spark):
    hist = scd2.history(events_df(spark, EDGE_FEED, sparse=True), EMPLOYEE_SPARSE)
    roster = serve.snapshot_as_of(hist, "employee_id", day(2), ["department"])
    assert 4 in [r["employee_id"] for r in roster.collect()]


def test_history_options_on_tied_edge_cases(spark):
    from dataclasses import replace
    events = events_df(spark, EDGE_FEED, sparse=True)

    def versions(spec, **kw):
        out: dict = {}
        for r in scd2.history(events, spec, **kw).orderBy("employee_id", "valid_from", "valid_to").collect():
            vt = None if r["valid_to"] is None else r["valid_to"].day
            out.setdefault(r["employee_id"], []).append((r["department"], r["salary"], r["valid_from"].day, vt))
        return out
    no_empty = versions(EMPLOYEE_SPARSE, drop_zero_length=True)
    assert sorted(no_empty[7], key=repr) == [("Law", 20, 3, None), ("Ops", 10, 1, 3)]
    assert no_empty[9] == [("Ops", 10, 1, None)]
    arrival = versions(replace(EMPLOYEE_SPARSE, tie_order="arrival"))
    # Key 8: the tied delete arrived last, so it closes the version, as in the current-state build.
    assert sorted(arrival[8], key=repr) == [("Ops", 10, 1, 3), ("Ops", 20, 3, 3)]
    # Key 9: the update arrived after its tied create, so the key ends with salary 20.
    assert sorted(arrival[9], key=repr) == [("Ops", 10, 1, 1), ("Ops", 20, 1, None)]


def test_composite_keys_equal_separate_builds(spark):
    from dataclasses import replace
    from pyspark.sql import functions as F
    events = events_df(spark, EDGE_FEED, sparse=True)
    events = events.withColumn("source_system", F.when(F.col("employee_id") % 2 == 0, "even").otherwise("odd"))
    spec = replace(EMPLOYEE_SPARSE, keys=("source_system", "employee_id"))
    both = rows(scd2.history(events, spec), ["source_system", "employee_id", "department", "salary", "valid_from"])
    single = []
    for src in ("even", "odd"):
        part = scd2.history(events.filter(F.col("source_system") == src), EMPLOYEE_SPARSE)
        single += [(src, *r) for r in rows(part, ["employee_id", "department", "salary", "valid_from"])]
    assert both == sorted(single)
    cur = rows(scd1.current_state_sparse(events, spec), ["source_system", "employee_id", "salary"])
    assert len(cur) == 12
