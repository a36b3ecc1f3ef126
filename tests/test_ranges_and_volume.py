"""Range digests, stored sketches, volume drift, compacted staging and snapshot-by-snapshot history."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from dimcraft.operators import quality, ranges, scd2, sketches
from dimcraft.plans import common, refresh, temporal
from dimcraft.sources.store import TableStore
from dimcraft.sources.tables import read_table
from dimcraft.spec import EMPLOYEE

WIDTHS = (10_000, 100, 10)


def test_only_differing_ranges_are_opened(spark):
    left = spark.createDataFrame([(i, "x", None) for i in range(-250, 1000)] + [(10**15 + 7, "x", 1)], "k long, a string, b int")
    right = left.filter("k != 17").withColumn("b", F.when(F.col("k") == -101, F.lit(5)).otherwise(F.col("b"))) \
        .union(spark.createDataFrame([(5000, "x", None)], left.schema))
    digests = [ranges.range_digests(side, "k", ["a", "b"], WIDTHS).cache() for side in (left, right)]
    found = {r.range_no for r in ranges.differing_ranges(*digests, WIDTHS).collect()}
    assert found == {1, -11, 500}
    kept = ranges.in_ranges(left, "k", ranges.differing_ranges(*digests, WIDTHS), WIDTHS[-1])
    assert {r.k for r in kept.collect()} == {*range(10, 20), *range(-110, -100)}
    assert ranges.differing_ranges(digests[0], digests[0], WIDTHS).count() == 0
    # Wider ranges add up their parts.
    totals = digests[0].groupBy("width").agg(F.sum("rows").alias("n"), F.sum("checksum").alias("c")).collect()
    assert {(r.n, r.c) for r in totals} == {(1251, totals[0].c)}


def test_a_value_that_moves_between_columns_differs(spark):
    one = spark.createDataFrame([(1, "a", None)], "k long, a string, b string")
    other = spark.createDataFrame([(1, None, "a")], "k long, a string, b string")
    digests = [ranges.range_digests(side, "k", ["a", "b"]) for side in (one, other)]
    assert ranges.differing_ranges(*digests).count() == 1


def test_rolling_estimates_stay_within_five_percent(spark):
    # Made-up arrivals: large groups, so that sketches really estimate, with repeats between days and groups.
    rows = spark.range(60_000).selectExpr("id % 20000 k", "if(id % 3 = 0, 'a', 'b') s", "timestamp'2024-01-01 12:00:00' + make_interval(0,0,0,int(id % 7) * 6) t")
    daily = sketches.daily_sketches(rows, "s", "t", "k")
    got = {(r.day, r.s): r for r in sketches.distinct_over_spans(daily, "s", {"week": 7, "ever": None}).collect()}
    assert len(got) == 3 * 37
    events = [(r.k, r.s, r.t.date()) for r in rows.collect()]
    for day in (date(2024, 1, 1), date(2024, 1, 6), date(2024, 1, 13), date(2024, 2, 6)):
        for s in ("a", "b", None):
            for name, days in (("week", 7), ("ever", 1000)):
                exact = len({k for k, group, d in events if s in (None, group) and day - timedelta(days=days) < d <= day})
                assert abs(got[day, s][name] - exact) <= 0.05 * exact


def test_a_small_lasting_shift_is_found(spark):
    # Made-up volume: 100 a day with a regular wobble; one source loses 10 % for two weeks, one doubles on a single day.
    first, wobble = date(2024, 1, 1), [0, 4, -4, 2, -2, 5, -5]
    usual = [100 + wobble[i % 7] for i in range(80)]
    lossy = [n - 10 if 45 <= i < 59 else n for i, n in enumerate(usual)]
    rows = [(name, first + timedelta(days=i), n) for name, days in (("steady", usual), ("lossy", lossy), ("short", usual[:20]))
            for i, n in enumerate(days)]
    got = quality.volume_drift(spark.createDataFrame(rows, "source string, day date, changes long"), "source").collect()
    down = [r for r in got if r.direction == "down"]
    assert [(r.source, r.started_on) for r in down] == [("lossy", first + timedelta(days=44))]  # a low day just before the loss
    assert down[0].detected_on < first + timedelta(days=59) and down[0].baseline_mean == 100.0 and 88 < down[0].shifted_mean < 93
    anomalies = quality.volume_drift(spark.createDataFrame([], "source string, day date, changes long"), "source")
    assert anomalies.count() == 0


def test_refresh_from_marked_files_equals_a_full_read(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "FILE_ROWS", 200)
    monkeypatch.setattr(refresh, "MOST_FILE_ROWS", 300)
    events, as_of = common.events(spark, sf001), datetime(2024, 12, 31, tzinfo=timezone.utc)
    stores = [TableStore(spark, str(tmp_path / name)) for name in ("whole", "marked")]
    for store in stores:
        refresh.refresh_history(spark, events, store, as_of - timedelta(hours=24), EMPLOYEE)
    want = refresh.refresh_history(spark, events, stores[0], as_of, EMPLOYEE)
    files = refresh.compact_staging(events, stores[1], as_of, EMPLOYEE).orderBy("first_employee_id", "last_employee_id").collect()
    got = refresh.refresh_history_from_files(spark, stores[1], EMPLOYEE)
    cols = ["scd2_key", "employee_id", "full_name", "department", "salary", "valid_from", "valid_to"]
    assert want.select(cols).exceptAll(got.select(cols)).count() == got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert sum(r.rows for r in files) == events.count() and max(r.rows for r in files) <= 300
    assert all(a.last_employee_id <= b.first_employee_id for a, b in zip(files, files[1:]))
    assert 0 < sum(r.must_read for r in files) < len(files)
    compact = stores[1].read(refresh.COMPACT_TABLE)
    assert compact.exceptAll(events).count() == events.exceptAll(compact).count() == 0


def test_snapshots_one_by_one_equal_all_at_once(spark, tmp_path):
    # Made-up snapshots: people come, change, end, vanish and return.
    states = {1: "aaaa", 2: "ab b", 3: "a-aa", 4: " aab", 5: "--a ", 6: "a  a", 7: "nnnn", 8: "----"}
    rows = [(datetime(2024, t + 1, 1, tzinfo=timezone.utc), key, None if s == "n" else s, "d", 1, "TERMINATED" if s == "-" else "ACTIVE")
            for key, line in states.items() for t, s in enumerate(line) if s != " "]
    snapshots = spark.createDataFrame(rows, "snapshot_ts timestamp, employee_id long, full_name string, department string, salary long, status string")
    store = TableStore(spark, str(tmp_path))
    for t in (1, 2, 3, 4, 4):
        got = temporal.refresh_snapshot_history(snapshots.filter(F.month("snapshot_ts") == t), store)
    want = scd2.from_snapshots(snapshots, "employee_id", temporal.E_COLS)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
