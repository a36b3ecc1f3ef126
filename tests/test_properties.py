"""Properties of the builders on generated change logs, checked against brute force."""

from datetime import datetime, timedelta, timezone

from compare import norm
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimcraft.operators import asof, quality, scd1, scd2
from dimcraft.plans import refresh as R
from dimcraft.sources import schemas
from dimcraft.sources.store import TableStore
from dimcraft.spec import EMPLOYEE, EMPLOYEE_SPARSE, SkewPolicy

BASE = datetime(2024, 3, 1, tzinfo=timezone.utc)
OPS = ["create", "update", "delete", "Update", "merge", None]
# Each example runs Spark jobs: a few examples, and no shrinking.
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck),
                    phases=[Phase.explicit, Phase.reuse, Phase.generate])

event = st.tuples(
    st.integers(1, 4),                       # key
    st.sampled_from(["Ann", "ann ", None]),  # name
    st.sampled_from(["Ops", "Law", None]),   # department
    st.sampled_from([10, 20, None]),         # salary
    st.sampled_from(OPS),
    st.integers(0, 6),                       # source hour (ties are common)
    st.integers(0, 40),                      # ingest delay in hours
)
feeds = st.lists(event, min_size=1, max_size=30)


def to_rows(feed):
    """Unique ingest time per row, so the latest event per key is never ambiguous."""
    rows = []
    for i, (k, n, d, s, op, h, delay) in enumerate(feed):
        src = BASE + timedelta(hours=h)
        ing = src + timedelta(hours=delay, microseconds=i)
        rows.append((k, n, d, s, op, src, ing, "gen", 1))
    return rows


def frame(spark, rows, sparse=False):
    df = spark.createDataFrame(rows, schemas.EMPLOYEE_EVENTS)
    return df.drop("_de_batch_id") if sparse else df


def brute_current(rows):
    best = {}
    for r in rows:
        if r[0] not in best or (r[5], r[6]) > (best[r[0]][5], best[r[0]][6]):
            best[r[0]] = r
    return {k: (r[1], r[2], r[3], r[4] in ("create", "update"), r[4]) for k, r in best.items()}


def as_dict(dim):
    return {r["employee_id"]: (r["full_name"], r["department"], r["salary"], r["is_active"],
                               r["last_source_operation"]) for r in dim.collect()}


def history_rows(df):
    cols = ["employee_id", "full_name", "department", "salary", "valid_from", "valid_to"]
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


@SETTINGS
@given(feeds, st.randoms())
def test_current_state_is_order_free_and_matches_brute_force(spark, feed, rnd):
    rows = to_rows(feed)
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    assert as_dict(scd1.current_state(frame(spark, shuffled), EMPLOYEE)) == brute_current(rows)


@SETTINGS
@given(feeds, st.integers(1, 4))
def test_incremental_runs_equal_full_refresh(spark, tmp_path_factory, feed, runs):
    rows = to_rows(feed)
    events = frame(spark, rows)
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    last = max(r[6] for r in rows)
    step = (last - BASE) / runs
    # Run times: evenly spaced, the last one exactly at the newest arrival.
    times = [BASE + step * i for i in range(1, runs)] + [last]
    for at in times:
        dim = R.refresh_current(spark, events, store, at, EMPLOYEE, lookback_hours=1)
    got, want = as_dict(dim), brute_current(rows)
    assert got == want, ({k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)},
                         sorted(rows, key=lambda r: (r[0], r[6])))
    hist_store = TableStore(spark, str(tmp_path_factory.mktemp("hist")))
    for at in times:
        hist = R.refresh_history(spark, events, hist_store, at, EMPLOYEE, lookback_hours=1)
    assert history_rows(hist) == history_rows(scd2.history(events, EMPLOYEE))


@SETTINGS
@given(feeds)
def test_sparse_incremental_equals_full(spark, tmp_path_factory, feed):
    rows = to_rows(feed)
    events = frame(spark, rows, sparse=True)
    store = TableStore(spark, str(tmp_path_factory.mktemp("sparse")))
    last = max(r[6] for r in rows)
    mid = BASE + (last - BASE) / 2
    R.refresh_current_sparse(spark, events, store, mid, EMPLOYEE_SPARSE, lookback_hours=1)
    dim = R.refresh_current_sparse(spark, events, store, last, EMPLOYEE_SPARSE, lookback_hours=1)
    assert as_dict(dim) == as_dict(scd1.current_state_sparse(events, EMPLOYEE_SPARSE))


@SETTINGS
@given(feeds)
def test_segmented_history_equals_plain(spark, feed):
    events = frame(spark, to_rows(feed), sparse=True)
    hot = EMPLOYEE_SPARSE.with_skew(SkewPolicy(hot_key_rows=2, segment_seconds=3600))
    plain = scd2.history(events, EMPLOYEE_SPARSE)
    split = scd2.history(events, hot)
    assert history_rows(split) == history_rows(plain)
    # Versions of a key never overlap and at most one is open.
    assert quality.interval_check(plain, "employee_id").count() == 0


@SETTINGS
@given(feeds)
def test_replay_by_day_equals_sequential_merge(spark, feed):
    rows = to_rows(feed)
    events = frame(spark, rows).withColumn("day", F.to_date(F.col("_de_ingested_datetime")))
    upserts, target = scd1.replay_by_day(events, EMPLOYEE, "day", lambda d: F.timestamp_seconds(F.unix_date(d)))
    # Sequential application of the guarded upsert, one ingest day at a time.
    stored, writes = {}, set()
    for d in sorted({r[6].date() for r in rows}):
        batch = [r for r in rows if r[6].date() == d]
        latest = {}
        for r in batch:
            if r[0] not in latest or (r[5], r[6]) > (latest[r[0]][5], latest[r[0]][6]):
                latest[r[0]] = r
        for k, r in latest.items():
            if k not in stored or r[5] >= stored[k][5]:
                stored[k] = r
                writes.add((k, d))
    assert as_dict(target) == {k: (r[1], r[2], r[3], r[4] in ("create", "update"), r[4]) for k, r in stored.items()}
    assert {(r["employee_id"], r["day"]) for r in upserts.collect()} == writes


intervals = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 8), st.one_of(st.none(), st.integers(0, 8))),
                     min_size=1, max_size=12)


@SETTINGS
@given(intervals)
def test_interval_check_matches_pair_count(spark, spans):
    rows = [(k, BASE + timedelta(hours=a), None if b is None else BASE + timedelta(hours=max(a, b)))
            for k, a, b in spans]
    df = spark.createDataFrame(rows, "employee_id long, valid_from timestamp, valid_to timestamp")
    got = {r["employee_id"]: (r["overlapping_pairs"], r["open_versions"])
           for r in quality.interval_check(df, "employee_id").collect()}
    split = {r["employee_id"]: (r["overlapping_pairs"], r["open_versions"])
             for r in quality.interval_check(df, "employee_id", SkewPolicy(hot_key_rows=2, segment_seconds=7200)).collect()}
    assert split == got
    want = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        live = [r for r in mine if r[2] is None or r[2] > r[1]]
        far = BASE + timedelta(days=999)
        pairs = sum(1 for i in range(len(live)) for j in range(i + 1, len(live))
                    if live[i][1] < (live[j][2] or far) and live[j][1] < (live[i][2] or far))
        opens = sum(1 for r in mine if r[2] is None)
        if pairs > 0 or opens > 1:
            want[k] = (pairs, opens)
    assert got == want


@SETTINGS
@given(feeds, st.lists(st.tuples(st.integers(1, 5), st.integers(0, 10)), min_size=1, max_size=15))
def test_asof_join_matches_brute_force(spark, feed, facts):
    hist = scd2.history(frame(spark, to_rows(feed)), EMPLOYEE)
    versions = [(r["employee_id"], r["valid_from"], r["valid_to"], r["scd2_key"]) for r in hist.collect()]
    fact_rows = [(i, k, (BASE + timedelta(hours=h)).replace(tzinfo=None)) for i, (k, h) in enumerate(facts)]
    fdf = spark.createDataFrame([(i, k, BASE + timedelta(hours=h)) for i, (k, h) in enumerate(facts)],
                                "fact_id long, employee_id long, ts timestamp")
    for skew in (SkewPolicy(), SkewPolicy(hot_key_rows=2, segment_seconds=7200)):
        got = {r["fact_id"]: (r["_v"]["scd2_key"] if r["_v"] else None)
               for r in asof.asof_attach(fdf, hist, "employee_id", "ts", ["scd2_key"], skew).collect()}
        want = {}
        for i, k, ts in fact_rows:
            match = [v[3] for v in versions if v[0] == k and v[1] <= ts and (v[2] is None or ts < v[2])]
            assert len(match) <= 1
            want[i] = match[0] if match else None
        assert got == want
