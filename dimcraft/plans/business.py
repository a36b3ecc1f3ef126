"""Business questions over the current and history dimensions.

The dimension is derived in the same plan from the landed log, so the
answers always agree with a full refresh of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators import bitemporal, lines, scd1, scd2, serve, temporal
from dimcraft.operators.asof import asof_attach
from dimcraft.operators.segments import counted
from dimcraft.plans import common
from dimcraft.sources.store import materialize
from dimcraft.sources.tables import read_table
from dimcraft.spec import EMPLOYEE, EMPLOYEE_SPARSE, POSITION, CdcSpec, SkewPolicy

ATTRS = ["full_name", "department", "salary"]
SALARY_MART = "mart_department_salary"
ROSTER_MART = "mart_active_roster"


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd1.current_state(common.events(spark, data_dir), EMPLOYEE)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.history(common.events(spark, data_dir), EMPLOYEE)


def employee_current_salary(spark: SparkSession, data_dir: str, employee_id: int = 1000) -> DataFrame:
    """What does this employee earn now (active or not)."""
    return serve.current_value(current(spark, data_dir), "employee_id", employee_id, ["salary"])


def active_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """All active employees with their current attributes, by employee id."""
    return serve.active_roster(current(spark, data_dir), "employee_id", ATTRS)


def top_earner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest current salary, inactive employees included; lowest id wins a tie."""
    return serve.top_by(current(spark, data_dir), "employee_id", "salary", ATTRS)


def top_active_earner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest current salary among active employees of the sparse-feed dimension."""
    dim = scd1.current_state_sparse(common.sparse_events(spark, data_dir), EMPLOYEE_SPARSE)
    return serve.top_by(dim.filter(F.col("is_active")), "employee_id", "salary", ATTRS)


def salary_timeline(spark: SparkSession, data_dir: str, employee_id: int = 1000) -> DataFrame:
    """Every version of one employee with its interval and salary, in time order."""
    return serve.timeline(history(spark, data_dir), "employee_id", employee_id, ["salary"])


def active_as_of(spark: SparkSession, data_dir: str, ts: str = "2024-12-31 23:59:59") -> DataFrame:
    """Employees holding a valid version at ``ts`` (half-open intervals), by employee id."""
    return serve.snapshot_as_of(history(spark, data_dir), "employee_id", C.utc(ts), ATTRS)


def first_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department each employee's history starts in."""
    return serve.first_version(history(spark, data_dir), "employee_id", ["department"])


def salary_as_of(spark: SparkSession, data_dir: str, employee_id: int = 1000,
                 ts: str = "2024-06-15 15:00:00") -> DataFrame:
    """One employee's salary at an instant; nothing before the first version or in a gap."""
    return serve.value_as_of(history(spark, data_dir), "employee_id", employee_id, C.utc(ts), ["salary"])


def current_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state read from the history: the open versions."""
    return serve.current_versions(history(spark, data_dir), "employee_id", ATTRS)


def _with_facts(spark: SparkSession, data_dir: str, events: DataFrame, spec: CdcSpec, cols: list[str]) -> tuple[DataFrame, DataFrame, SkewPolicy]:
    """Payroll lines, the history, and the hot keys of both, counted once on the landed tables."""
    facts = read_table(spark, data_dir, "payroll_facts").select("payroll_id", "employee_id", "payroll_ts", *cols)
    skew = counted(spec.skew, ["employee_id"], events, facts)
    return facts, scd2.history(events, spec.with_skew(skew)), skew


def payroll_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payroll line with the employee version valid at its payroll time."""
    facts, hist, skew = _with_facts(spark, data_dir, common.events(spark, data_dir), EMPLOYEE, ["gross_cents", "currency"])
    return serve.point_in_time_join(facts, hist, "employee_id", "payroll_ts", ["scd2_key", "department", "salary"], skew=skew)


def payroll_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll lines whose employee had another department or salary than was known at payroll time."""
    facts = materialize(read_table(spark, data_dir, "payroll_facts").dropDuplicates(["payroll_id"]), spark, "payroll")
    known = materialize(bitemporal.history(common.events(spark, data_dir), EMPLOYEE), spark, "bitemporal")
    cols, skew = ["department", "salary"], counted(EMPLOYEE.skew, ["employee_id"], known, facts)
    then = asof_attach(facts, bitemporal.as_first_reported(known), "employee_id", "payroll_ts", cols, skew).withColumnRenamed("_v", "_then")
    both = asof_attach(then, known.filter("known_to is null"), "employee_id", "payroll_ts", cols, skew)
    state = lambda version: F.when(F.col(version).isNotNull(), F.struct(*[F.col(f"{version}.{c}") for c in cols]))
    return both.filter(~state("_then").eqNullSafe(state("_v"))).select(
        "payroll_id", "employee_id", "payroll_ts", "pay_run", "gross_cents", "currency",
        *[F.col(f"{version}.{c}").alias(f"{name}_{c}") for name, version in (("then", "_then"), ("now", "_v")) for c in cols])


def payroll_unmatched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll lines with no valid employee version, and why."""
    facts, hist, skew = _with_facts(spark, data_dir, common.events(spark, data_dir), EMPLOYEE, [])
    return serve.unmatched_facts(facts, materialize(hist, spark, "history"), "employee_id", "payroll_ts", "payroll_id", skew)


def salary_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every salary change between consecutive versions, with old and new salary."""
    events = common.events(spark, data_dir)
    skew = counted(EMPLOYEE.skew, ["employee_id"], events)
    return serve.change_events(scd2.history(events, EMPLOYEE.with_skew(skew)), "employee_id", "salary", skew)


def headcount_by_department_daily(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                                  end: str = "2024-12-31") -> DataFrame:
    """Daily headcount and salary total per department at 23:59:59 UTC of each day of 2024."""
    totals = serve.daily_totals(history(spark, data_dir), C.norm_label("department"), "salary", start, end,
                                tick_offset_seconds=86_399)
    return totals.select("day", F.col("group").alias("department"), "headcount",
                         F.col("measure_total").alias("salary_total"))


def salary_mart(dim: DataFrame) -> DataFrame:
    """Salary figures of the active employees of a current dimension per department."""
    s = F.col("salary")
    return (dim.filter("is_active").groupBy(C.norm_label("department").alias("department"))
            .agg(F.count(F.lit(1)).alias("employees"), F.count(s).alias("salaried"),
                 F.sum(s).alias("salary_total"), F.min(s).alias("salary_min"), F.max(s).alias("salary_max"))
            .withColumn("salary_avg", F.try_divide(F.col("salary_total").cast("double"), F.col("salaried"))))


def department_salary_mart(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Pre-aggregated salary figures of active employees per department, written as a table."""
    return common.store(spark, warehouse).write(SALARY_MART, salary_mart(current(spark, data_dir)))


def approx_salary_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile salary of active employees per department, from a sketch.

    ``percentile_approx`` keeps a bounded-size summary per group (relative rank
    error about 1 / accuracy), reduced map-side, so no group is sorted whole.
    """
    dim = current(spark, data_dir).filter(F.col("is_active") & F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (dim.groupBy(C.norm_label("department").alias("department"))
            .agg(F.count(F.lit(1)).alias("salaried"), q.alias("_q"))
            .select("department", "salaried", F.col("_q")[0].alias("p50_est"), F.col("_q")[1].alias("p90_est")))


def payroll_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll per month, department (valid at payroll time) and currency."""
    matched = payroll_point_in_time(spark, data_dir)
    return (matched.groupBy(C.utc_month("payroll_ts").alias("month"),
                            C.norm_label("department").alias("department"),
                            C.norm_label("currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("gross_cents"), F.lit(0)).alias("gross_cents_total"),
                 F.countDistinct("employee_id").alias("employees")))


def position_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payroll line with the position (title, location, manager) held at its payroll time."""
    facts, positions, skew = _with_facts(spark, data_dir, common.positions(spark, data_dir), POSITION, [])
    return serve.point_in_time_join(facts, positions, "employee_id", "payroll_ts",
                                    ["position_id", "job_title", "location", "manager_id"], skew=skew)


def manager_span_of_control(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                            end: str = "2024-12-31") -> DataFrame:
    """Direct reports per manager at 23:59:59 UTC of each month end, from the position history.

    A report is an employee whose position version valid at the tick names the
    manager.  ``manager_active`` tells whether the manager's own current
    employee row is active, to spot reports attached to departed managers.
    """
    positions = scd2.history(common.positions(spark, data_dir), POSITION).filter(F.col("manager_id").isNotNull())
    daily = serve.daily_totals(positions, F.col("manager_id"), None, start, end, tick_offset_seconds=86_399)
    month_ends = daily.filter(F.col("day") == F.last_day("day"))
    managers = current(spark, data_dir).select(F.col("employee_id").alias("group"), "is_active")
    return (month_ends.join(managers, "group", "left")
            .select(F.col("day").alias("month_end"), F.col("group").alias("manager_id"),
                    F.col("headcount").alias("direct_reports"),
                    F.coalesce(F.col("is_active"), F.lit(False)).alias("manager_active")))


def department_turnover_monthly(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                                end: str = "2024-12-31") -> DataFrame:
    """Joiners, leavers and transfers per department and month, with reconciling headcounts."""
    turnover = temporal.monthly_turnover(history(spark, data_dir), "employee_id", C.norm_label("department"), start, end)
    return turnover.withColumnRenamed("group", "department")


def time_under_managers(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2025-01-01") -> DataFrame:
    """How long each employee reported to each manager, by the manager's department at the time."""
    positions = scd2.history(common.positions(spark, data_dir), POSITION)
    spent = temporal.time_under(positions, history(spark, data_dir).withColumnRenamed("employee_id", "manager_id"), "employee_id",
                                "manager_id", C.norm_label("department"), C.utc(start), C.utc(end))
    return spent.select("employee_id", "manager_id", F.col("known").alias("manager_employed"),
                        F.col("label").alias("manager_department"), (F.col("micros") / F.lit(float(C.MICROS_PER_DAY))).alias("days"))


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current employee's line to the top and the number of people below them."""
    staff = scd1.current_state(common.positions(spark, data_dir), POSITION).filter("is_active")
    staff = materialize(staff.select("employee_id", "manager_id"), spark, "staff")
    return lines.reporting_lines(staff, "employee_id", "manager_id")
