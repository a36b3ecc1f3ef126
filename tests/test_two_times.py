"""History with valid and known time, against histories rebuilt from what had arrived."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators import bitemporal, scd2
from dimcraft.plans import business, common
from dimcraft.sources import schemas
from dimcraft.sources.tables import read_table
from dimcraft.spec import EMPLOYEE

COLS = ["employee_id", "full_name", "department", "salary", "valid_from", "valid_to"]


def known_at(rows, k):
    return rows.filter((F.col("known_from") <= C.ts_lit(k)) & (F.col("known_to").isNull() | (F.col("known_to") > C.ts_lit(k)))).select(COLS)


def shuffled_events(spark, keys=40, seed=3):
    """Made-up events in a few source instants that arrive in any order, some of them twice and many with NULLs."""
    rng, start, rows = random.Random(seed), datetime(2024, 1, 1, tzinfo=timezone.utc), []
    for key in range(keys):
        for _ in range(rng.randint(1, 14)):
            at = start + timedelta(hours=rng.randint(0, 6))
            event = (key, rng.choice(["a", "b", None]), rng.choice(["x", "y", None]), rng.choice([1, 2, None]),
                     rng.choice(["create", "update", "update", "delete", "merge", None]), at)
            for _ in range(rng.choice([1, 1, 2])):
                rows.append((*event, start + timedelta(hours=rng.randint(0, 12), microseconds=rng.randint(0, 10**9)), "s", 1))
    return spark.createDataFrame(rows, schemas.EMPLOYEE_EVENTS)


def test_every_past_report_is_reproduced(spark):
    events = shuffled_events(spark).cache()
    rows = bitemporal.history(events, EMPLOYEE).cache()
    for hour in (0, 1, 3, 5, 8, 13):
        k = datetime(2024, 1, 1, hour, tzinfo=timezone.utc)
        want = scd2.history(events.filter(F.col("_de_ingested_datetime") <= C.ts_lit(k)), EMPLOYEE, drop_zero_length=True).select(COLS)
        got = known_at(rows, k)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0, hour
    assert rows.filter("known_to <= known_from or valid_to <= valid_from").count() == 0
    # Neighbouring stretches of one version are one row.
    again = rows.alias("a").join(rows.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in COLS]
                                 + [F.col("a.known_to") == F.col("b.known_from")])
    assert again.count() == 0


def test_no_events(spark):
    assert bitemporal.history(spark.createDataFrame([], schemas.EMPLOYEE_EVENTS), EMPLOYEE).count() == 0


def test_restated_lines_match_rebuilt_histories(spark, sf001):
    events, facts = common.events(spark, sf001), read_table(spark, sf001, "payroll_facts")
    late = events.join(facts.select("employee_id", "payroll_ts"), "employee_id").filter("_de_ingested_datetime > payroll_ts")
    got = {r.payroll_id: r for r in business.payroll_restatements(spark, sf001).collect()}
    assert {r.employee_id for r in got.values()} <= {r.employee_id for r in late.select("employee_id").distinct().collect()}
    lines = facts.orderBy(F.xxhash64("payroll_id")).limit(3).collect() + [r for r in facts.collect() if r.payroll_id in got][:3]
    now = scd2.history(events, EMPLOYEE).cache()
    for line in lines:
        def state(history):
            at = C.ts_lit(line.payroll_ts.replace(tzinfo=timezone.utc))
            found = history.filter((F.col("employee_id") == line.employee_id) & C.valid_at("valid_from", "valid_to", at)).collect()
            return [(r.department, r.salary) for r in found]
        known = events.filter(F.col("_de_ingested_datetime") <= C.ts_lit(line.payroll_ts.replace(tzinfo=timezone.utc)))
        then, today = state(scd2.history(known, EMPLOYEE)), state(now)
        assert (then != today) == (line.payroll_id in got)
        if then != today:
            r = got[line.payroll_id]
            assert [(r.then_department, r.then_salary)] == (then or [(None, None)])
            assert [(r.now_department, r.now_salary)] == (today or [(None, None)])


def test_long_logs_are_replayed_in_many_tasks(spark, monkeypatch):
    events = shuffled_events(spark)
    want = bitemporal.history(events, EMPLOYEE)
    monkeypatch.setattr(bitemporal, "TASK_ROWS", 5)
    got = bitemporal.history(events, EMPLOYEE)
    assert got.rdd.getNumPartitions() == -(-events.count() // 5)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
