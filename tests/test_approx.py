"""Sketch-based reports stay within their stated error of the exact figures."""

import math

from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators import quality, scd1
from dimcraft.plans import business, common
from dimcraft.spec import EMPLOYEE


def test_distinct_estimates_within_five_percent(spark, sf01):
    events = common.events(spark, sf01)
    est = quality.approx_distinct_daily(events, EMPLOYEE, "source_system")
    exact = events.groupBy("source_system", C.utc_date("_de_ingested_datetime").alias("ingest_date")).agg(
        F.countDistinct("employee_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, ["source_system", "ingest_date"]).collect()
    assert rows
    for r in rows:
        assert r["rows"] == r["n"]
        assert abs(r["distinct_employees_est"] - r["exact"]) <= 0.05 * r["exact"]


def test_salary_quantiles_within_rank_error(spark, sf01):
    got = {r["department"]: r for r in business.approx_salary_quantiles(spark, sf01).collect()}
    dim = scd1.current_state(common.events(spark, sf01), EMPLOYEE).filter("is_active and salary is not null")
    groups: dict = {}
    for r in dim.select(C.norm_label("department").alias("d"), "salary").collect():
        groups.setdefault(r["d"], []).append(r["salary"])
    assert set(groups) == set(got)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        assert got[dept]["salaried"] == n
        for q, col in ((0.5, "p50_est"), (0.9, "p90_est")):
            exact_rank = math.ceil(q * n)
            est = got[dept][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            tolerance = max(1, 0.01 * n)
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tolerance
