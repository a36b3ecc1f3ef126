"""Checks find faults planted in small test-built data and pass clean data; store and staging behave."""

from datetime import date, datetime, timedelta, timezone

from fixtures import FULL_SAMPLE, events_df
from pyspark.sql import functions as F

from dimcraft.operators import quality, scd1, scd2
from dimcraft.plans import refresh as R
from dimcraft.sources import schemas
from dimcraft.sources.staging import Staging
from dimcraft.sources.store import TableStore
from dimcraft.spec import EMPLOYEE

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def ev(spark, rows):
    """(key, salary, op, source hours, ingest hours, source system, batch) as full-image events."""
    out = [(k, f"E{k}", "Ops", s, op, T0 + timedelta(hours=sh), T0 + timedelta(hours=ih), sys, b)
           for k, s, op, sh, ih, sys, b in rows]
    return spark.createDataFrame(out, schemas.EMPLOYEE_EVENTS)


def test_control_files_flag_each_fault(spark):
    events = ev(spark, [(1, 10, "create", 0, 1, "a", 100), (2, 20, "create", 0, 1, "a", 100),
                        (3, 30, "create", 0, 2, "a", 101), (4, 40, "create", 0, 3, "a", 102),
                        (5, 50, "create", 0, 4, "a", 103), (5, None, "update", 1, 4, "a", 103),
                        (6, 60, "create", 0, 5, "b", 104)])
    manifests = spark.createDataFrame([
        (100, "a", 2, 30, 2, T0), (100, "a", 2, 30, 2, T0),  # sent twice, identical
        (101, "a", 2, 30, 1, T0),                           # count differs
        (102, "a", 1, 41, 1, T0),                           # salary differs
        (103, "a", 2, 50, 2, T0),                           # distinct employees differ
        (105, "b", 3, 0, 1, T0),                            # nothing landed
    ], schemas.BATCH_MANIFESTS)
    landed = quality.batch_landed_totals(events, "_de_batch_id", "source_system", "salary", "employee_id")
    got = {r["batch_id"]: r["status"] for r in quality.verify_control_files(landed, manifests).collect()}
    assert got == {100: "ok", 101: "count_mismatch", 102: "salary_mismatch", 103: "employee_mismatch",
                   104: "missing_manifest", 105: "count_mismatch"}
    comp = {(r["source_system"], r["batch_date"]): (r["declared_rows"], r["landed_rows"], r["missing_rows"])
            for r in quality.cdc_completeness(landed, manifests).collect()}
    assert comp == {("a", date(2024, 3, 1)): (7, 6, 1), ("b", date(2024, 3, 1)): (3, 0, 3), ("b", None): (0, 1, -1)}


def test_freshness_flags_quiet_and_late_sources(spark):
    events = ev(spark, [(1, 1, "create", 0, 47.5, "fresh", 1), (2, 1, "create", 0, 20, "late", 1),
                        (3, 1, "create", 0, 60, "future_only", 1)])
    got = {r["source_system"]: (r["rows_last_24h"], r["is_stale"])
           for r in quality.freshness(events, EMPLOYEE, "source_system", T0 + timedelta(hours=48), 60).collect()}
    assert got == {"fresh": (1, False), "late": (0, True), "future_only": (0, True)}


def test_reconcile_labels_missing_extra_and_wrong_columns(spark):
    dim = spark.createDataFrame([(1, "A", "Ops", 10, True), (2, "B", "Ops", 20, True), (3, "C", "Law", 30, False)],
                                "employee_id long, full_name string, department string, salary long, is_active boolean")
    src = spark.createDataFrame([(1, "A", "Ops", 10, True), (3, "C", "Ops", 30, True), (4, "D", "Ops", 40, True)],
                                "employee_id long, full_name string, department string, salary long, is_active boolean")
    cols = [(c, F.col(f"r.{c}"), F.col(f"l.{c}")) for c in ["full_name", "department", "salary", "is_active"]]
    got = {r["employee_id"]: (r["issue"], r["mismatched_columns"])
           for r in quality.compare_rows(src, dim, "employee_id", cols).collect()}
    assert got == {2: ("extra", []), 3: ("wrong", ["department", "is_active"]), 4: ("missing", [])}


def test_volume_anomaly_on_a_spike_and_on_an_empty_day(spark):
    rows = []
    for d in range(40):
        n = 50 if d == 35 else (0 if d == 34 else 3)
        rows += [(d * 10 + i, 1, "update", d * 24, d * 24 + 1, "s", 1) for i in range(n)]
    got = {r["day"]: r["is_anomaly"] for r in quality.volume_anomalies(ev(spark, rows), EMPLOYEE, "source_system").collect()}
    first = min(got)
    # Day 34 is empty against a flat baseline (stddev 0); day 35 is a spike.
    assert got[first + timedelta(days=34)] and got[first + timedelta(days=35)]
    assert not got[first + timedelta(days=30)] and not got[first]


def test_redeliveries_counted_on_their_arrival_day(spark):
    rows = [(1, 10, "update", 0, 1, "s", 1), (1, 10, "update", 0, 30, "s", 2), (1, 10, "update", 0, 31, "s", 2),
            (2, 10, "update", 0, 1, "s", 1)]
    got = {r["ingest_date"]: (r["rows"], r["repeat_rows"])
           for r in quality.redelivery_report(ev(spark, rows), EMPLOYEE, "source_system").collect()}
    assert got == {date(2024, 3, 1): (2, 0), date(2024, 3, 2): (2, 2)}


def test_heal_rebuilds_only_trailing_keys(spark, tmp_path):
    events = events_df(spark, FULL_SAMPLE)
    store = TableStore(spark, str(tmp_path))
    stuck = events.filter("employee_id = 102 or _de_source_datetime < '2024-03-01'")
    store.write(R.CURRENT_TABLE, scd1.stamp_audit(scd1.current_state(stuck, EMPLOYEE), T0))
    report = R.heal_current(spark, events, store, EMPLOYEE).collect()
    assert [r["employee_id"] for r in report] == [101]
    healed = {r["employee_id"]: r["salary"] for r in store.read(R.CURRENT_TABLE).collect()}
    assert healed == {101: 95000, 102: 72000}


def test_store_versions_and_bookmarks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("t") is None and store.bookmark("t") is None
    store.write("t", spark.range(3), bookmark=T0)
    store.write("t", spark.range(5), bookmark=T0 + timedelta(hours=1))
    fresh = TableStore(spark, str(tmp_path))
    assert fresh.read("t").count() == 5
    assert fresh.bookmark("t").replace(tzinfo=None) == (T0 + timedelta(hours=1)).replace(tzinfo=None)


def test_staging_loads_each_file_once(spark, tmp_path):
    src = tmp_path / "landed"
    ev(spark, [(1, 1, "create", 0, 1, "s", 1)]).coalesce(1).write.parquet(str(src / "f1"))
    staging = Staging(spark, str(tmp_path / "staging"), schemas.EMPLOYEE_EVENTS)
    assert staging.load(str(src / "*")) == 1
    assert staging.load(str(src / "*")) == 0
    ev(spark, [(2, 1, "create", 0, 30, "s", 2)]).coalesce(1).write.parquet(str(src / "f2"))
    assert staging.load(str(src / "*")) == 1
    got = sorted((r["employee_id"], r["ingest_date"]) for r in staging.read().collect())
    assert got == [(1, date(2024, 3, 1)), (2, date(2024, 3, 2))]


def test_history_from_snapshots(spark):
    s1, s2, s3 = T0, T0 + timedelta(days=30), T0 + timedelta(days=60)
    snaps = spark.createDataFrame([
        (s1, 1, "A", "Ops", 10, "ACTIVE"), (s2, 1, "A", "Ops", 10, "ACTIVE"), (s3, 1, "A", "Ops", 20, "ACTIVE"),
        (s1, 2, "B", "Ops", 10, "ACTIVE"), (s3, 2, "B", "Ops", 10, "ACTIVE"),
        (s1, 3, "C", "Ops", 10, "TERMINATED"), (s2, 3, "C", "Ops", 10, "ACTIVE"),
    ], schemas.SOURCE_SNAPSHOTS)
    got = sorted((r["employee_id"], r["salary"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                 for r in scd2.from_snapshots(snaps, "employee_id", ["full_name", "department", "salary"]).collect())
    d = lambda t: t.day
    assert got == [(1, 10, d(s1), d(s3)), (1, 20, d(s3), None), (2, 10, d(s1), d(s2)), (2, 10, d(s3), None),
                   (3, 10, d(s2), d(s3))]


def test_row_checksums_ignore_order_and_see_moved_nulls(spark):
    a = spark.createDataFrame([(1, "x", None), (1, None, "x"), (2, "y", "z")], "b long, c1 string, c2 string")
    shuffled = a.orderBy(F.rand(7))
    s1 = {r["b"]: (r["rows"], r["checksum"]) for r in quality.batch_checksums(a, "b", ["c1", "c2"]).collect()}
    s2 = {r["b"]: (r["rows"], r["checksum"]) for r in quality.batch_checksums(shuffled, "b", ["c1", "c2"]).collect()}
    assert s1 == s2
    one = spark.createDataFrame([(1, "x", None)], "b long, c1 string, c2 string")
    other = spark.createDataFrame([(1, None, "x")], "b long, c1 string, c2 string")
    h1 = quality.batch_checksums(one, "b", ["c1", "c2"]).first()["checksum"]
    h2 = quality.batch_checksums(other, "b", ["c1", "c2"]).first()["checksum"]
    assert h1 != h2


def test_store_keeps_column_order_of_partitioned_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(1, date(2024, 1, 1), "a")], "k long, day date, v string")
    assert store.write("p", df, partition_by=("day",)).columns == ["k", "day", "v"]
    assert TableStore(spark, str(tmp_path)).read("p").columns == ["k", "day", "v"]
