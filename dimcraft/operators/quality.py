"""Data-quality checks over change logs and dimensions.

Every check is a distributed job that returns its findings as rows; nothing
is collected to the driver.  Counting over groups uses aggregates that reduce
map-side, so a hot key or a large group of copies never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimcraft.functions import columns as C
from dimcraft.operators.segments import running_count
from dimcraft.operators.sketches import distinct_sketch
from dimcraft.sources.store import materialize
from dimcraft.spec import CdcSpec, SkewPolicy


def freshness(events: DataFrame, spec: CdcSpec, by: str, as_of: datetime, max_lag_minutes: float,
              window_hours: int = 24) -> DataFrame:
    """Per source: last arrival up to ``as_of``, lag in minutes, rows in the last day, staleness."""
    ing = F.col(spec.ingest_ts)
    at = C.ts_lit(as_of)
    counted = ing <= at
    recent = counted & (ing > F.timestamp_add("HOUR", F.lit(-window_hours), at))
    agg = events.groupBy(by).agg(F.max(F.when(counted, ing)).alias("last_ingested"),
                                 F.count(F.when(recent, F.lit(1))).alias("rows_last_24h"))
    lag = (F.unix_micros(at) - F.unix_micros(F.col("last_ingested"))) / F.lit(60_000_000.0)
    stale = F.coalesce(lag > F.lit(float(max_lag_minutes)), F.lit(True)) | (F.col("rows_last_24h") == 0)
    return agg.select(by, "last_ingested", lag.alias("lag_minutes"), "rows_last_24h", stale.alias("is_stale"))


def batch_landed_totals(events: DataFrame, batch_col: str, by: str, salary: str, key: str) -> DataFrame:
    """Per landed batch: source, row count, exact salary total and distinct keys."""
    total = F.sum(F.col(salary).cast("decimal(38,0)"))
    return (events.groupBy(batch_col)
            .agg(F.max(by).alias("_landed_source"), F.count(F.lit(1)).alias("landed_rows"),
                 F.coalesce(total, F.lit(0)).cast("long").alias("landed_salary_total"),
                 F.countDistinct(key).alias("landed_employees")))


def verify_control_files(landed: DataFrame, manifests: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Each batch against its control file: missing manifest, count, salary or employee mismatch."""
    m = manifests.distinct()
    both = landed.withColumnRenamed("_de_batch_id", batch_col).join(m, batch_col, "full")
    status = (F.when(F.col("declared_rows").isNull(), F.lit("missing_manifest"))
              .when(F.col("declared_rows") != F.col("landed_rows"), F.lit("count_mismatch"))
              .when(F.col("declared_salary_total") != F.col("landed_salary_total"), F.lit("salary_mismatch"))
              .when(F.col("declared_employees") != F.col("landed_employees"), F.lit("employee_mismatch"))
              .otherwise(F.lit("ok")))
    zero = F.lit(0).cast("long")
    out = both.select(batch_col, F.coalesce(F.col("source_system"), F.col("_landed_source")).alias("source_system"),
                      "declared_rows", F.coalesce("landed_rows", zero).alias("landed_rows"),
                      "declared_salary_total", F.coalesce("landed_salary_total", zero).alias("landed_salary_total"),
                      "declared_employees", F.coalesce("landed_employees", zero).alias("landed_employees"))
    return out.withColumn("status", status)


def cdc_completeness(landed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Changes declared by the source against changes landed, per source and manifest day.

    Landed batches without a manifest form one extra row per source with a
    NULL day.
    """
    m = manifests.distinct().withColumn("batch_date", C.utc_date("sent_at"))
    lb = landed.select(F.col("_de_batch_id").alias("batch_id"), "landed_rows", "_landed_source")
    declared = (m.join(lb, "batch_id", "left")
                .groupBy("source_system", "batch_date")
                .agg(F.sum("declared_rows").alias("declared_rows"),
                     F.coalesce(F.sum("landed_rows"), F.lit(0)).cast("long").alias("landed_rows")))
    orphan = (lb.join(m.select("batch_id"), "batch_id", "left_anti")
              .groupBy(F.col("_landed_source").alias("source_system"))
              .agg(F.sum("landed_rows").cast("long").alias("landed_rows"))
              .select("source_system", F.lit(None).cast("date").alias("batch_date"),
                      F.lit(0).cast("long").alias("declared_rows"), "landed_rows"))
    out = declared.unionByName(orphan)
    return out.select("source_system", "batch_date", "declared_rows", "landed_rows",
                      (F.col("declared_rows") - F.col("landed_rows")).alias("missing_rows"),
                      F.try_divide(F.col("landed_rows").cast("double"), F.col("declared_rows")).alias("completeness"))


def measures_row(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One long row per named measure from a single aggregate over ``df``."""
    agg = df.agg(*[m.cast("long").alias(n) for n, m in measures.items()])
    pairs = ", ".join(f"'{n}', `{n}`" for n in measures)
    return agg.selectExpr(f"stack({len(measures)}, {pairs}) AS (measure, value)")


def control_totals(dim_side: DataFrame, source_side: DataFrame) -> DataFrame:
    """Measure-by-measure comparison of two one-row-per-measure tables."""
    d = dim_side.withColumnRenamed("value", "dimension_value")
    s = source_side.withColumnRenamed("value", "source_value")
    both = d.join(s, "measure", "full")
    diff = F.col("dimension_value") - F.col("source_value")
    return both.select("measure", "dimension_value", "source_value", diff.alias("difference"),
                       (diff == 0).alias("matches"))


def late_arrival_profile(events: DataFrame, spec: CdcSpec, by: str, late_hours: float = 24.0) -> DataFrame:
    """Ingest lag per source and arrival day: counts, late and negative lags, max and exact p95."""
    lag = C.hours_between(spec.ingest_ts, spec.source_ts)
    rows = events.select(by, C.utc_date(spec.ingest_ts).alias("ingest_date"), lag.alias("_lag"))
    return (rows.groupBy(by, "ingest_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_lag") > late_hours, F.lit(1))).alias("late_rows"),
                 F.count(F.when(F.col("_lag") < 0, F.lit(1))).alias("negative_lag_rows"),
                 F.max("_lag").alias("max_lag_hours"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _lag)").alias("p95_lag_hours")))


def redelivery_report(events: DataFrame, spec: CdcSpec, by: str) -> DataFrame:
    """Repeated deliveries per source and arrival day.

    Each change's first delivery (earliest ingest time) is the original; all
    others are repeats.  Two aggregates and no per-row join: rows per (source,
    day), and per change the (source, day) of its original, counted per
    (source, day).  Repeats are the difference.
    """
    change = [*spec.keys, spec.source_ts, spec.op, *spec.attrs]
    day = C.utc_date(spec.ingest_ts)
    rows = events.groupBy(F.col(by), day.alias("ingest_date")).agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col(spec.ingest_ts).alias("_i"), F.col(by).alias("_b")))
    originals = (events.groupBy(*change).agg(first.alias("_f"))
                 .groupBy(F.col("_f._b").alias(by), C.utc_date("_f._i").alias("ingest_date"))
                 .agg(F.count(F.lit(1)).alias("_orig")))
    out = rows.join(originals, [by, "ingest_date"], "left")
    repeats = F.col("rows") - F.coalesce(F.col("_orig"), F.lit(0))
    return out.select(by, "ingest_date", "rows", repeats.alias("repeat_rows"),
                      (repeats / F.col("rows")).alias("repeat_share"))


def compare_rows(left: DataFrame, right: DataFrame, key: str, columns: list[tuple[str, Column, Column]],
                 left_name: str = "missing", right_name: str = "extra") -> DataFrame:
    """Key-by-key comparison of two tables: 'missing' (only in ``left``), 'extra' (only in
    ``right``) or 'wrong' with the differing columns in order.  Matching keys give no row.

    ``columns`` lists (name, left expression, right expression); expressions
    refer to the prefixed columns ``l.<c>`` / ``r.<c>``.
    """
    l = left.select(F.col(key).alias("_k"), F.struct(*left.columns).alias("l"), F.lit(True).alias("_in_l"))
    r = right.select(F.col(key).alias("_k"), F.struct(*right.columns).alias("r"), F.lit(True).alias("_in_r"))
    both = l.join(r, "_k", "full")
    diffs = F.filter(F.array(*[F.when(~a.eqNullSafe(b), F.lit(n)) for n, a, b in columns]), lambda x: x.isNotNull())
    issue = (F.when(F.col("_in_r").isNull(), F.lit(left_name))
             .when(F.col("_in_l").isNull(), F.lit(right_name))
             .when(F.size(diffs) > 0, F.lit("wrong")))
    empty = F.array().cast("array<string>")
    out = both.select(F.col("_k").alias(key), issue.alias("issue"),
                      F.when(F.col("_in_l").isNotNull() & F.col("_in_r").isNotNull(), diffs)
                      .otherwise(empty).alias("mismatched_columns"))
    return out.filter(F.col("issue").isNotNull())


def daily_volume(events: DataFrame, spec: CdcSpec, by: str) -> DataFrame:
    """``by``, ``day`` and ``changes`` for every source and UTC ingest day between the log's first and last, empty days as zero."""
    day = C.utc_date(spec.ingest_ts)
    counts = events.groupBy(F.col(by), day.alias("day")).agg(F.count(F.lit(1)).alias("changes"))
    bounds = events.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    sources = events.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    spine = (sources.select(by, F.explode(F.sequence(bounds.select("_lo").scalar(), bounds.select("_hi").scalar()))
                            .alias("day")))
    return spine.join(counts, [by, "day"], "left").withColumn("changes", F.coalesce("changes", F.lit(0)).cast("long"))


def volume_drift(volume: DataFrame, by: str, baseline_days: int = 28, slack: float = 0.5, limit: float = 8.0) -> DataFrame:
    """Lasting shifts of daily volume that no single day shows, by cumulative sums.

    A watch takes its first ``baseline_days`` days as the usual volume.  Then it adds up by how many standard deviations,
    less ``slack``, each day lies above, and in a second sum below.  Either sum falls back to zero when the days return to
    normal.  When one exceeds ``limit`` the shift is reported and a new watch starts the next day.  ``volume`` has one row
    per source and day, so a task holds no more than the days of a source.
    """
    def watch(days: pd.DataFrame) -> pd.DataFrame:
        days, found, start = days.sort_values("day").reset_index(drop=True), [], 0
        while start + baseline_days < len(days):
            usual = days["changes"][start:start + baseline_days]
            mean, deviation = float(usual.mean()), max(float(usual.std(ddof=1)), 1.0)
            sums, since, start = {"up": 0.0, "down": 0.0}, {"up": None, "down": None}, start + baseline_days
            for at in range(start, len(days)):
                start = at + 1
                z = (days["changes"][at] - mean) / deviation
                for direction, step in (("up", z), ("down", -z)):
                    sums[direction] = max(0.0, sums[direction] + step - slack)
                    since[direction] = None if sums[direction] == 0 else at if since[direction] is None else since[direction]
                direction = max(sums, key=sums.get)
                if sums[direction] > limit:
                    began = since[direction]
                    found.append((days[by][at], days["day"][at], direction, days["day"][began], mean,
                                  float(days["changes"][began:at + 1].mean())))
                    break
        return pd.DataFrame(found, columns=[by, "detected_on", "direction", "started_on", "baseline_mean", "shifted_mean"])

    return volume.select(by, "day", "changes").groupBy(by).applyInPandas(
        watch, f"`{by}` string, detected_on date, direction string, started_on date, baseline_mean double, shifted_mean double")


def volume_anomalies(events: DataFrame, spec: CdcSpec, by: str, days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Daily change volume per source against its trailing ``days`` days, empty days as zero.

    The trailing mean and sample stddev come from a window over the days of a source.
    """
    full = daily_volume(events, spec, by)
    w = Window.partitionBy(by).orderBy("day").rowsBetween(-days, -1)
    stats = (full.withColumn("_n", F.count(F.lit(1)).over(w))
             .withColumn("_mean", F.avg("changes").over(w))
             .withColumn("_sd", F.stddev_samp("changes").over(w)))
    enough = F.col("_n") >= days
    mean = F.when(enough, F.col("_mean"))
    sd = F.when(enough, F.col("_sd"))
    z = F.when(sd != 0, (F.col("changes") - mean) / sd)
    anomaly = (F.when(~enough, F.lit(False))
               .when(sd == 0, F.col("changes") != mean)
               .otherwise(F.abs(z) > z_limit))
    return stats.select(by, "day", "changes", mean.alias("baseline_mean"), sd.alias("baseline_stddev"),
                        z.alias("z"), anomaly.alias("is_anomaly"))


def interval_check(history: DataFrame, key: str, skew: SkewPolicy = SkewPolicy()) -> DataFrame:
    """Keys whose versions overlap or that have several open versions.

    Overlapping pairs are counted without pairing rows: of n non-empty
    versions of a key, a pair is disjoint exactly when one ends at or before
    the other starts.  A sweep over the key's start and end points (ends
    first at equal times) counts, for each start, the ends already passed;
    overlapping pairs = n(n-1)/2 - disjoint pairs.  The sweep is a running
    count over (key, time segment), so a key with very many versions is split.
    """
    # Versions without length neither overlap nor are open.
    v = history.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    # Both points of a version in one pass: its start (kind 1) and, when closed, its end (kind 0).
    start = F.struct(F.col("valid_from").alias("_t"), F.lit(1).alias("_kind"), F.col("valid_to").isNull().cast("int").alias("_open"))
    end = F.struct(F.col("valid_to").alias("_t"), F.lit(0).alias("_kind"), F.lit(0).alias("_open"))
    points = materialize(v.select(key, F.inline(F.array_compact(F.array(start, F.when(F.col("valid_to").isNotNull(), end))))),
                         history.sparkSession, "interval-points")
    swept = running_count(points, [key], "_t", [F.col("_t"), F.col("_kind")], F.col("_kind") == 0, skew) \
        .withColumnRenamed("_running", "_ends_before")
    per_key = (swept.groupBy(key)
               .agg(F.sum("_kind").alias("_n"), F.sum("_open").alias("open_versions"),
                    F.sum(F.when(F.col("_kind") == 1, F.col("_ends_before"))).alias("_disjoint")))
    pairs = (F.col("_n") * (F.col("_n") - 1) / 2 - F.col("_disjoint")).cast("long")
    out = per_key.select(key, pairs.alias("overlapping_pairs"), "open_versions")
    return out.filter((F.col("overlapping_pairs") > 0) | (F.col("open_versions") > 1))


def hot_keys_report(events: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with most events and their share of all rows; ties to the lower key."""
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("events"))
    total = events.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("events").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("events").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "events",
                      (F.col("events") / total).alias("share"))


def approx_distinct_daily(events: DataFrame, spec: CdcSpec, by: str) -> DataFrame:
    """Rows and estimated distinct keys per source and arrival day.

    The sketch keeps small groups nearly exact and reduces map-side, so only sketches are shuffled.
    """
    distinct = F.hll_sketch_estimate(distinct_sketch(spec.keys[0]))
    return (events.groupBy(F.col(by), C.utc_date(spec.ingest_ts).alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("rows"), distinct.cast("double").alias("distinct_employees_est")))


def first_bad_layer(layers: list[tuple[str, DataFrame]], key: str, cols: list[str]) -> DataFrame:
    """For each key whose row in the last layer differs from the first, the first layer where it broke.

    ``layers`` are (name, rows) in pipeline order, each with ``key`` and
    ``cols``.  A key breaks at layer i when its row there is missing ('missing'),
    appears without a row in layer i-1 ('extra'), or differs NULL-safely
    ('wrong', with the differing columns).  One aggregate puts every layer's
    row of a key side by side, so the layers are compared without joins.
    """
    tagged = None
    for i, (_, df) in enumerate(layers):
        part = df.select(key, F.lit(i).alias("_layer"), F.struct(*cols).alias("_row"))
        tagged = part if tagged is None else tagged.unionByName(part)
    n = len(layers)
    side = tagged.groupBy(key).agg(*[F.max(F.when(F.col("_layer") == i, F.col("_row"))).alias(f"_r{i}")
                                     for i in range(n)])

    def step(i: int) -> tuple[Column, Column]:
        prev, cur = F.col(f"_r{i - 1}"), F.col(f"_r{i}")
        diffs = F.filter(F.array(*[F.when(~prev[c].eqNullSafe(cur[c]), F.lit(c)) for c in cols]),
                         lambda x: x.isNotNull())
        issue = (F.when(prev.isNotNull() & cur.isNull(), F.lit("missing"))
                 .when(prev.isNull() & cur.isNotNull(), F.lit("extra"))
                 .when(prev.isNotNull() & (F.size(diffs) > 0), F.lit("wrong")))
        return issue, F.when(issue == "wrong", diffs).otherwise(F.array().cast("array<string>"))

    broken = ~F.col("_r0").eqNullSafe(F.col(f"_r{n - 1}"))
    layer, issue, detail = F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    for i in range(n - 1, 0, -1):
        iss, det = step(i)
        layer = F.when(iss.isNotNull(), F.lit(layers[i][0])).otherwise(layer)
        detail = F.when(iss.isNotNull(), det).otherwise(detail)
        issue = F.when(iss.isNotNull(), iss).otherwise(issue)
    return side.filter(broken).select(key, layer.alias("first_bad_layer"), issue.alias("issue"),
                                      detail.alias("mismatched_columns"))


def batch_checksums(rows: DataFrame, batch_col: str, cols: list[str]) -> DataFrame:
    """Per batch: row count and the sum of row hashes as an exact DECIMAL(38,0).

    The sum is independent of row order and file layout, so it can be compared
    with a checksum the source computes the same way; summing as DECIMAL avoids
    the overflow a BIGINT sum of 64-bit hashes would hit.
    """
    h = C.row_checksum(cols).cast("decimal(38,0)")
    return rows.groupBy(batch_col).agg(F.count(F.lit(1)).alias("rows"), F.sum(h).alias("checksum"))


def landed_checksums(events: DataFrame, batch_col: str, cols: list[str], ts: str) -> DataFrame:
    """Per landed batch: rows and the sum of row hashes as the sources compute them for their control files.

    A row's hash is the first 32 bits of the MD5 of its values and its source
    time in epoch microseconds, joined by '|', NULL as empty text.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    digest = F.md5(F.concat_ws("|", *texts, F.coalesce(F.unix_micros(ts).cast("string"), F.lit(""))))
    row_hash = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return events.groupBy(F.col(batch_col).alias("batch_id")).agg(F.count(F.lit(1)).alias("landed_rows"),
                                                                 F.sum(row_hash).alias("landed_checksum"))


def verify_checksums(landed: DataFrame, declared: DataFrame) -> DataFrame:
    """Each batch's landed checksum against the declared one; repeated declarations count once."""
    both = landed.join(declared.distinct(), "batch_id", "full")
    zero = F.lit(0).cast("long")
    status = (F.when(F.col("row_checksum").isNull(), F.lit("missing_checksum"))
              .when(F.col("landed_rows").isNull(), F.lit("not_landed"))
              .when(F.col("row_checksum") != F.col("landed_checksum"), F.lit("mismatch")).otherwise(F.lit("ok")))
    return both.select("batch_id", F.coalesce("landed_rows", zero).alias("landed_rows"),
                       F.col("row_checksum").alias("declared_checksum"),
                       F.coalesce("landed_checksum", zero).alias("landed_checksum"), status.alias("status"))
