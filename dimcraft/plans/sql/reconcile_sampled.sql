-- Reconciliation restricted to keys whose remainder modulo 100 is below 5.
WITH d AS (SELECT * FROM ({{scd1_full_refresh}}) WHERE employee_id % 100 < 5),
s AS (SELECT * FROM source_snapshots WHERE snapshot_ts = TIMESTAMPTZ '2024-12-31 23:59:59+00' AND employee_id % 100 < 5),
r AS (SELECT * FROM ({{reconcile_snapshot}}) WHERE employee_id % 100 < 5),
k AS (SELECT employee_id FROM d UNION SELECT employee_id FROM s)
SELECT (SELECT count(*) FROM k) AS sampled_keys, count(*) AS sampled_mismatches,
       CASE WHEN (SELECT count(*) FROM k) > 0 THEN count(*) / (SELECT count(*) FROM k) END AS mismatch_rate,
       count(*) FILTER (WHERE issue = 'missing') AS missing, count(*) FILTER (WHERE issue = 'extra') AS extra,
       count(*) FILTER (WHERE issue = 'wrong') AS wrong
FROM r
