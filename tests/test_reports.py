"""Reports on small inputs with known answers."""

import random
from datetime import timedelta

from fixtures import FULL_SAMPLE, events_df, t
from pyspark.sql import functions as F

from dimcraft.operators import lines, logs, scd1, scd2, serve, temporal
from dimcraft.plans import business, checks
from dimcraft.plans import refresh as R
from dimcraft.plans.temporal import refresh_hourly_bridge
from dimcraft.sources import schemas
from dimcraft.sources.store import TableStore
from dimcraft.spec import EMPLOYEE, SkewPolicy


def follow(boss, who):
    """(status, top, levels, people passed) by walking one line."""
    seen, at = [who], who
    while True:
        up = boss[at]
        if up is None or up not in boss:
            return "complete" if up is None else "broken", at, len(seen) - 1, set(seen[1:])
        if up in seen:
            return "loop", None, None, set(seen)
        seen.append(up)
        at = up


def check_lines(spark, boss):
    got = {r[0]: tuple(r[1:]) for r in lines.reporting_lines(
        spark.createDataFrame(list(boss.items()), "employee_id long, manager_id long"), "employee_id", "manager_id").collect()}
    walked = {who: follow(boss, who) for who in boss}
    want = {who: (boss[who], *walked[who][:3], sum(1 for o, up in boss.items() if up == who and o != who),
                  sum(1 for o in boss if o != who and who in walked[o][3])) for who in boss}
    assert got == want


def test_reporting_lines_of_every_shape(spark):
    # A long line; a loop of three with a tail; someone who is their own manager; a departed manager.
    boss = {1: None, **{i: i - 1 for i in range(2, 20)}, 30: 31, 31: 32, 32: 30, 33: 30, 34: 33, 35: 34, 36: 35, 37: 36,
            40: 40, 41: 40, 50: 999, 51: 50}
    check_lines(spark, boss)


def test_reporting_lines_at_random(spark):
    pick = random.Random(5)
    check_lines(spark, {i: pick.choice([None, 999, *range(60)]) if i % 7 == 0 else pick.randrange(60) for i in range(60)})


def test_reporting_lines_of_nobody(spark):
    check_lines(spark, {})


def test_run_monitor_with_and_without_hot_groups(spark):
    pick = random.Random(3)
    at = t("2024-01-01")
    runs = [(i, pick.choice(["a", "b"]), "u", "w", at + timedelta(hours=pick.randrange(480)), pick.choice([0, 60_000, 9_000_000]),
             pick.choice([None, 100, 300]), 1.0, pick.choice(["SUCCESS", "SUCCESS", "FAILED"])) for i in range(150)]
    want = {}
    for i, tag, _, _, start, ms, size, _, _ in runs:
        usual = [r[6] for r in runs if r[1] == tag and r[8] == "SUCCESS" and r[6] and timedelta() < start - r[4] <= timedelta(days=7)]
        end = start + timedelta(milliseconds=ms)
        mean = sum(usual) / len(usual) if usual else None
        want[i] = (mean, size / mean if mean and size else None, sum(
            1 for r in runs if r[0] != i and r[1] == tag and max(r[4], start) < min(r[4] + timedelta(milliseconds=r[5]), end)))
    log = spark.createDataFrame(runs, schemas.QUERY_HISTORY)
    for skew in (SkewPolicy(), SkewPolicy(hot_key_rows=50, segment_seconds=86_400)):
        got = {r["query_id"]: (r["usual_bytes"], r["scan_growth"], r["overlapping_runs"])
               for r in logs.run_monitor(log, "query_tag", skew=skew).collect()}
        assert got == want


def test_lifecycle_of_the_sample(spark):
    hist = scd2.history(events_df(spark, FULL_SAMPLE), EMPLOYEE)
    got = temporal.lifecycle_events(hist, "employee_id", {"salary": F.col("salary").cast("string")})
    rows = [tuple(r[c] for c in ("employee_id", "event_type", "old_value", "new_value")) for r in got.orderBy("employee_id", "event_ts").collect()]
    assert rows == [(101, "started", None, None), (101, "changed", "75000", "85000"), (101, "ended", None, None),
                    (101, "returned", None, None), (102, "started", None, None), (102, "changed", "65000", "72000")]


def test_first_bad_layer_names_each_faulty_layer(spark, tmp_path):
    people = [(i, f"E{i}", "Ops", 10, "create", "2024-01-10 09:00") for i in range(1, 6)]
    events, store = events_df(spark, people), TableStore(spark, str(tmp_path))
    source = spark.createDataFrame([(t("2024-02-01"), i, f"E{i}", "Ops", 99 if i == 1 else 10, "ACTIVE") for i in range(1, 6)],
                                   schemas.SOURCE_SNAPSHOTS)
    dim = scd1.current_state(events, EMPLOYEE).filter("employee_id != 2")        # the dimension lost 2
    store.write(R.CURRENT_TABLE, dim)
    report = serve.active_roster(dim, "employee_id", business.ATTRS).selectExpr(  # the report has 3's name wrong
        "employee_id", "if(employee_id = 3, 'X', full_name) as full_name", "department", "salary")
    store.write(business.ROSTER_MART, report)
    got = {r["employee_id"]: (r["first_bad_layer"], r["issue"]) for r in checks.first_bad_layer(source, events, store).collect()}
    assert got == {1: ("staging", "wrong"), 2: ("dimension", "missing"), 3: ("report", "wrong")}


def test_hourly_bridge_refresh_equals_a_fresh_one(spark, tmp_path):
    at = t("2024-01-20 00:00")
    hour = lambda h: at + timedelta(hours=h)
    # (employee, salary, source hour, ingest hour): late, ahead of its time, plain and long unchanged.
    feed = [(1, 10, -300, -300), (1, 20, -100, 2), (2, 10, -300, -300), (2, 30, 2, 0), (3, 10, -50, -50), (4, 10, 3, 3)]
    events = spark.createDataFrame([(k, f"E{k}", "Ops", s, "update", hour(a), hour(b), "s", 1) for k, s, a, b in feed],
                                   schemas.EMPLOYEE_EVENTS)
    positions = spark.createDataFrame([(3, 7, "Clerk", "Rome", None, 1.0, "create", hour(-20), hour(3))], schemas.POSITION_EVENTS)
    store, fresh = TableStore(spark, str(tmp_path / "a")), TableStore(spark, str(tmp_path / "b"))
    for run in (0, 1, 3, 3):
        got = refresh_hourly_bridge(events, positions, store, hour(run))
    want = refresh_hourly_bridge(events, positions, fresh, hour(3))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert want.select("tick").distinct().count() == 168
