"""Data-quality and monitoring jobs over the landed tables and the dimensions they feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators import logs, quality, ranges, rules, scd1, scd2, sketches
from dimcraft.plans import business, common
from dimcraft.plans import refresh as R
from dimcraft.sources.store import TableStore, materialize
from dimcraft.sources.tables import read_table
from dimcraft.spec import EMPLOYEE

AS_OF = "2024-12-31 00:00:00"
YEAR_END = "2024-12-31 23:59:59"
COMPARED = ["full_name", "department", "salary"]
REFRESH_TAGS = ("dim_employee_refresh", "dim_history_refresh")


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = AS_OF, max_lag_minutes: float = 60) -> DataFrame:
    """Per source system: last arrival, lag in minutes, rows in the last day, and a stale flag."""
    return quality.freshness(common.events(spark, data_dir), EMPLOYEE, "source_system", C.utc(as_of),
                             max_lag_minutes)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_landed_totals(common.events(spark, data_dir), "_de_batch_id", "source_system",
                                       "salary", "employee_id")


def cdc_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against landed changes per source system and manifest day."""
    return quality.cdc_completeness(_landed(spark, data_dir), read_table(spark, data_dir, "batch_manifests"))


def verify_control_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch against its control file: rows, salary total and distinct employees."""
    return quality.verify_control_files(_landed(spark, data_dir), read_table(spark, data_dir, "batch_manifests"))


def verify_batch_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed batch against its declared checksum: rows lost or altered although the counts agree."""
    cols = ["employee_id", *COMPARED, "_de_source_operation"]
    landed = quality.landed_checksums(common.events(spark, data_dir), "_de_batch_id", cols, "_de_source_datetime")
    return quality.verify_checksums(landed, read_table(spark, data_dir, "batch_checksums"))


def verified_current_dimension(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The current dimension from verified batches alone.

    A batch counts when rows, salary total, distinct employees and checksum are
    all declared and all agree.  Every row of the other batches goes to a
    quarantine table with the reasons.
    """
    events, store = common.events(spark, data_dir), common.store(spark, warehouse)
    totals = verify_control_files(spark, data_dir).select("batch_id", F.col("status").alias("_totals"))
    sums = verify_batch_checksums(spark, data_dir).select("batch_id", F.col("status").alias("_checksum"))
    failed = [F.when(F.col(c) != "ok", F.col(c)) for c in ("_totals", "_checksum")]
    batches = totals.join(sums, "batch_id", "full").select(
        F.col("batch_id").alias("_de_batch_id"), F.concat_ws(", ", *failed).alias("reason"))
    judged = events.join(materialize(batches, spark, "judged-batches"), "_de_batch_id", "left")
    held_back = judged.filter(F.coalesce(F.col("reason") != "", F.lit(True)))
    store.write("quarantined_events", held_back.select(*events.columns, "reason"))
    dim = scd1.current_state(judged.filter(F.col("reason") == ""), EMPLOYEE)
    return store.write("dim_employee_verified", dim, cluster_by=EMPLOYEE.keys, colocated=True)


def year_end_snapshot(spark: SparkSession, data_dir: str, ts: str = YEAR_END) -> DataFrame:
    snaps = read_table(spark, data_dir, "source_snapshots")
    return snaps.filter(F.col("snapshot_ts") == C.ts_lit(ts))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate control totals of the current dimension against the year-end source snapshot."""
    dim = scd1.current_state(common.events(spark, data_dir), EMPLOYEE)
    src = year_end_snapshot(spark, data_dir)
    d_active = F.col("is_active")
    s_active = F.coalesce(F.col("status") == "ACTIVE", F.lit(False))
    measures = lambda active: {
        "row_count": F.count(F.lit(1)),
        "distinct_employees": F.countDistinct("employee_id"),
        "active_count": F.count(F.when(active, F.lit(1))),
        "active_salary_total": F.coalesce(F.sum(F.when(active, F.col("salary").cast("decimal(38,0)"))), F.lit(0)),
    }
    return quality.control_totals(quality.measures_row(dim, measures(d_active)),
                                  quality.measures_row(src, measures(s_active)))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest lag per source system and arrival day, against the 24-hour lookback."""
    return quality.late_arrival_profile(common.events(spark, data_dir), EMPLOYEE, "source_system")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries per source system and arrival day."""
    return quality.redelivery_report(common.events(spark, data_dir), EMPLOYEE, "source_system")


def _reconcile(dim: DataFrame, src: DataFrame) -> DataFrame:
    d = dim.select("employee_id", *COMPARED, "is_active")
    s = src.select("employee_id", *COMPARED, F.coalesce(F.col("status") == "ACTIVE", F.lit(False)).alias("is_active"))
    cols = [(c, F.col(f"r.{c}"), F.col(f"l.{c}")) for c in [*COMPARED, "is_active"]]
    return quality.compare_rows(s, d, "employee_id", cols, left_name="missing", right_name="extra")


def reconcile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the current dimension that are missing, extra or wrong against the year-end snapshot."""
    dim = scd1.current_state(common.events(spark, data_dir), EMPLOYEE)
    return _reconcile(dim, year_end_snapshot(spark, data_dir))


def reconcile_key_ranges(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Where the current dimension and the year-end snapshot differ, from wide key ranges down to single employees.

    Both sides' digests are stored, so that a later run, or the source itself, can compare with them.  Rows are compared
    only in ranges whose digests disagree.
    """
    store, values = common.run_store(spark, "key_ranges", warehouse), [*COMPARED, "is_active"]
    dim = materialize(scd1.current_state(common.events(spark, data_dir), EMPLOYEE).select("employee_id", *values), spark, "ranged-dimension")
    src = year_end_snapshot(spark, data_dir).withColumn("is_active", F.coalesce(F.col("status") == "ACTIVE", F.lit(False)))
    digests = [store.write(name, ranges.range_digests(side, "employee_id", values))
               for name, side in (("dimension_ranges", dim), ("snapshot_ranges", src))]
    differ = materialize(ranges.differing_ranges(*digests), spark, "differing-ranges")
    sides = [ranges.in_ranges(side, "employee_id", differ) for side in (dim, src)]
    issues = _reconcile(sides[0], sides[1]).select("employee_id", (F.col("issue") != "missing").alias("in_left"),
                                                   (F.col("issue") != "extra").alias("in_right"))
    return ranges.ranges_with(issues, "employee_id", *digests).select(
        "width", "range_no", F.col("left_rows").alias("dimension_rows"), F.col("right_rows").alias("snapshot_rows"))


def reconcile_sampled(spark: SparkSession, data_dir: str, modulus: int = 100, below: int = 5) -> DataFrame:
    """Mismatch rate against the year-end snapshot from a fixed key sample.

    The same key filter is applied to the change log and the snapshot before
    anything is built, so only the sampled keys are processed on either side.
    """
    sample = (F.col("employee_id") % modulus) < below
    dim = scd1.current_state(common.events(spark, data_dir).filter(sample), EMPLOYEE)
    src = year_end_snapshot(spark, data_dir).filter(sample)
    issues = _reconcile(dim, src)
    keys = dim.select("employee_id").union(src.select("employee_id")).distinct()
    n = keys.agg(F.count(F.lit(1)).alias("sampled_keys"))
    counts = issues.agg(F.count(F.lit(1)).alias("sampled_mismatches"),
                        F.count(F.when(F.col("issue") == "missing", 1)).alias("missing"),
                        F.count(F.when(F.col("issue") == "extra", 1)).alias("extra"),
                        F.count(F.when(F.col("issue") == "wrong", 1)).alias("wrong"))
    return counts.select(n.scalar().alias("sampled_keys"), "sampled_mismatches",
                         F.try_divide(F.col("sampled_mismatches").cast("double"), n.scalar()).alias("mismatch_rate"),
                         "missing", "extra", "wrong")


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with unusual change volume per source against the trailing four weeks."""
    return quality.volume_anomalies(common.events(spark, data_dir), EMPLOYEE, "source_system")


def change_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting shifts of a source's daily change volume that are too small to stand out on any single day."""
    return quality.volume_drift(quality.daily_volume(common.events(spark, data_dir), EMPLOYEE, "source_system"), "source_system")


def validate_change_window(spark: SparkSession, data_dir: str, since: str = "2024-12-29 00:00:00",
                           as_of: str = AS_OF, warehouse: str | None = None) -> DataFrame:
    """Check the stored dimension only for keys changed since the last validation watermark.

    The stored dimension is the one written by the run at ``since``.  Keys with
    an event ingested in (since, as_of] are rebuilt from their own events and
    compared with their stored rows; the rest of the table is not read.
    """
    events, store = common.events(spark, data_dir), common.run_store(spark, "validate_window", warehouse)
    stored = R.refresh_current(spark, events, store, since, EMPLOYEE)
    batch = events.filter((F.col("_de_ingested_datetime") > C.ts_lit(since))
                          & (F.col("_de_ingested_datetime") <= C.ts_lit(as_of)))
    checked = batch.select("employee_id").distinct()
    expected = scd1.current_state(R.upto(events, EMPLOYEE, C.utc(as_of)).join(checked, "employee_id", "left_semi"),
                                  EMPLOYEE)
    stored_checked = stored.join(checked, "employee_id", "left_semi")
    compared = ["full_name", "department", "salary", "is_active", "last_source_operation", "last_source_datetime"]
    cols = [(c, F.col(f"l.{c}"), F.col(f"r.{c}")) for c in compared]
    return quality.compare_rows(expected.select("employee_id", *compared), stored_checked.select("employee_id", *compared),
                                "employee_id", cols, left_name="missing", right_name="extra")


def dimension_constraint_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data tests the dimensions promise, one row per test with its failing row count."""
    events = common.events(spark, data_dir)
    dim = scd1.current_state(events, EMPLOYEE)
    hist = scd2.history(events, EMPLOYEE)
    facts = read_table(spark, data_dir, "payroll_facts")
    pos = read_table(spark, data_dir, "position_events")
    keys = dim.select("employee_id")
    ok_ops = F.col("last_source_operation").isin("create", "update", "delete")
    tests = [
        ("dim_unique_key", dim.groupBy("employee_id").count().filter("count > 1")),
        ("dim_not_null_key", dim.filter(F.col("employee_id").isNull())),
        ("dim_accepted_operation", dim.filter(~F.coalesce(ok_ops, F.lit(False)))),
        ("history_one_current", hist.filter("is_current").groupBy("employee_id").count().filter("count > 1")),
        ("payroll_employee_exists", facts.join(keys, "employee_id", "left_anti")),
        ("position_employee_exists", pos.join(keys, "employee_id", "left_anti")),
        ("position_manager_exists", pos.filter(F.col("manager_id").isNotNull())
         .join(keys.withColumnRenamed("employee_id", "manager_id"), "manager_id", "left_anti")),
    ]
    rows = [df.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(name).alias("test_name"), "failing_rows")
            for name, df in tests]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def discover_data_rules(spark: SparkSession, data_dir: str, before: str = "2024-12-01 00:00:00") -> DataFrame:
    """Which columns identify rows and which determine others in the change logs and payroll, and which rules newer rows break."""
    found = None
    for name, ts in (("employee_events", EMPLOYEE.ingest_ts), ("position_events", EMPLOYEE.ingest_ts), ("payroll_facts", "payroll_ts")):
        part = rules.discovered(read_table(spark, data_dir, name), F.col(ts) < C.ts_lit(before)).select(F.lit(name).alias("table_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def hot_key_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The employees with the most change events and their share of the log."""
    return quality.hot_keys_report(common.events(spark, data_dir), "employee_id", n)


def approx_distinct_employees_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct employees per source system and arrival day."""
    return quality.approx_distinct_daily(common.events(spark, data_dir), EMPLOYEE, "source_system")


def distinct_employees_rolling(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Estimated distinct employees of the last 7 and 28 days and to date, for every day, from stored daily sketches."""
    daily = sketches.daily_sketches(common.events(spark, data_dir), "source_system", "_de_ingested_datetime", "employee_id")
    stored = common.store(spark, warehouse).write("distinct_employees_daily", daily)
    return sketches.distinct_over_spans(stored, "source_system", {"last_7_days": 7, "last_28_days": 28, "to_date": None})


def query_slowdown_triage(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Query tags whose median runtime grew in the last week, and new tags."""
    log = read_table(spark, data_dir, "query_history").filter(F.col("status") == "SUCCESS")
    return logs.slowdown_triage(log, "query_tag", "elapsed_ms", "start_time", C.utc(as_of))


def cost_spike_triage(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Warehouse and tag pairs ranked by last week's credits above their usual weekly use."""
    log = read_table(spark, data_dir, "query_history")
    return logs.cost_spike_triage(log, ["warehouse_name", "query_tag"], "credits_used", "start_time", C.utc(as_of))


def warehouse_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each warehouse was in each hour, and how long dimension refreshes competed with other queries."""
    return logs.hourly_load(read_table(spark, data_dir, "query_history"), "warehouse_name", F.col("query_tag").isin(*REFRESH_TAGS))


def refresh_run_monitor(spark: SparkSession, data_dir: str, tags: tuple[str, ...] = REFRESH_TAGS) -> DataFrame:
    """Each dimension refresh run: its scan against the usual scan, and the runs it overlapped."""
    log = read_table(spark, data_dir, "query_history").filter(F.col("query_tag").isin(*tags))
    return logs.run_monitor(log, "query_tag")


def mart_totals_check(events: DataFrame, store: TableStore, as_of: str | datetime) -> DataFrame:
    """The stored department mart's totals against staging up to ``as_of`` and against the mart's previous run.

    Both marts are read as their runs left them.  A department that a side lacks counts as 0 there.
    The comparison is stored, so that the next one has this run's totals.
    """
    sides = {"staging": business.salary_mart(scd1.current_state(R.upto(events, EMPLOYEE, as_of), EMPLOYEE)),
             "mart": store.read(business.SALARY_MART), "prior": store.read(business.SALARY_MART, back=1)}
    totals = None
    for name, side in sides.items():
        if side is not None:
            side = side.select("department", "employees", "salary_total", F.lit(name).alias("_side"))
            totals = side if totals is None else totals.unionByName(side)
    of = lambda side, figure: F.coalesce(F.sum(F.when(F.col("_side") == side, F.col(figure))), F.lit(0)).cast("long")
    both = totals.groupBy("department").agg(*[of(side, figure).alias(f"{side}_{figure}")
                                              for figure in ("employees", "salary_total") for side in sides])
    agree = [F.col(f"mart_{f}") == F.col(f"staging_{f}") for f in ("employees", "salary_total")]
    checked = both.select("*", (agree[0] & agree[1]).alias("matches_staging"),
                          (F.col("mart_employees") - F.col("prior_employees")).alias("employees_change"),
                          (F.col("mart_salary_total") - F.col("prior_salary_total")).alias("salary_change"))
    return store.write("mart_totals_check", checked, bookmark=C.utc(as_of))


def first_bad_layer(source: DataFrame, staged: DataFrame, store: TableStore) -> DataFrame:
    """Active employees that the stored roster report has wrong, each with the first layer that went wrong.

    ``source`` is the source system's own snapshot and ``staged`` the staged
    events up to its time.  Dimension and report are read as their last runs
    stored them, so a stale or broken table shows as the layer it is.
    """
    layers = [("source", source.filter("status = 'ACTIVE'")),
              ("staging", scd1.current_state(staged, EMPLOYEE).filter("is_active")),
              ("dimension", store.read(R.CURRENT_TABLE).filter("is_active")),
              ("report", store.read(business.ROSTER_MART))]
    return quality.first_bad_layer([(n, d.select("employee_id", *COMPARED)) for n, d in layers],
                                   "employee_id", COMPARED)
