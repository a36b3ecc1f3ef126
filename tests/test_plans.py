"""Physical plans of the builders: one shuffle, no nested loops, no Python, pruned scans."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dimcraft.operators import quality, rules, scd1, scd2, serve, temporal
from dimcraft.plans import business, common
from dimcraft.spec import EMPLOYEE, POSITION, SkewPolicy

# Nested-loop and Cartesian joins, row-at-a-time or Arrow Python, and windows forced into one partition.
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "SinglePartition")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_build_shuffles_once(spark, sf001):
    text = plan(scd2.history(common.events(spark, sf001), EMPLOYEE))
    assert text.count("Exchange") == 1
    assert not any(f in text for f in FORBIDDEN)


def test_current_state_is_one_aggregate_with_partial_reduce(spark, sf001):
    text = plan(scd1.current_state(common.events(spark, sf001), EMPLOYEE))
    assert text.count("Exchange") == 1
    assert "partial_max" in text
    assert not any(f in text for f in FORBIDDEN)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(business.employee_current_salary(spark, sf001))
    assert "source_system" not in text and "_de_batch_id" not in text


def test_point_in_time_join_has_no_interval_join(spark, sf001):
    text = plan(business.payroll_point_in_time(spark, sf001))
    assert not any(f in text for f in FORBIDDEN)


def test_top_by_is_a_per_partition_top_n(spark, sf001):
    dim = scd1.current_state(common.events(spark, sf001), EMPLOYEE)
    assert "TakeOrderedAndProject" in plan(serve.top_by(dim, "employee_id", "salary", ["salary"]))


def test_incremental_merge_never_shuffles_the_stored_table(spark, sf001):
    events = common.events(spark, sf001)
    target = scd1.stamp_audit(scd1.current_state(events, EMPLOYEE), datetime(2025, 1, 1, tzinfo=timezone.utc))
    latest = scd1.current_state(events.filter("employee_id % 5 = 0"), EMPLOYEE)
    merged = scd1.merge_latest(target, latest, EMPLOYEE, datetime(2025, 1, 2, tzinfo=timezone.utc),
                               broadcast_keys=True)
    text = plan(merged)
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    assert text.count("BroadcastHashJoin") >= 3


def test_builders_keep_windows_partitioned(spark, sf001):
    events = common.events(spark, sf001)
    for df in (scd2.history(events, EMPLOYEE), scd1.current_state(events, EMPLOYEE),
               business.payroll_point_in_time(spark, sf001), business.salary_change_events(spark, sf001)):
        assert not any(f in plan(df) for f in FORBIDDEN)


@pytest.mark.parametrize("bridge, start, end", [
    (temporal.bridge_daily, "2024-01-01", "2024-12-31"),
    (temporal.bridge_hourly, datetime(2024, 12, 24, tzinfo=timezone.utc), datetime(2024, 12, 31, tzinfo=timezone.utc))])
def test_bridges_move_spans_and_not_ticks(spark, sf001, bridge, start, end):
    e, p = scd2.history(common.events(spark, sf001), EMPLOYEE), scd2.history(common.positions(spark, sf001), POSITION)
    text = plan(bridge(e, p, "employee_id", ["salary"], ["job_title"], start, end))
    assert 0 < text.index("Generate explode(sequence(_lo") < text.index("Exchange")


def test_long_logs_are_dealt_to_more_tasks(spark, sf001):
    events = common.events(spark, sf001)
    rows = events.count()
    text = plan(scd2.history(events, EMPLOYEE.with_skew(SkewPolicy(task_rows=rows // 100))))
    assert text.count("Exchange") == 1
    tasks = -(-rows // (rows // 100))
    assert f", {tasks}), REPARTITION_BY_NUM" in text


def test_interval_check_goes_over_the_history_once(spark, sf001):
    assert "Join" not in plan(quality.interval_check(scd2.history(common.events(spark, sf001), EMPLOYEE), "employee_id"))


def test_breaches_are_counted_without_a_sort(spark):
    # Made-up rows in which a determines b until the last one.
    rows = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (3, 7)], "a int, b int")
    assert "SortAggregate" not in plan(rules.discovered(rows, F.col("b") < 7, most=1))


def test_lifecycle_events_build_the_history_once(spark, sf001):
    events = temporal.lifecycle_events(scd2.history(common.events(spark, sf001), EMPLOYEE), "employee_id", {"salary": F.col("salary").cast("string")})
    assert "Window" not in plan(events)
