-- Tags whose median runtime in the last week (before 2025-01-01) grew against the prior four weeks.
WITH q AS (
    SELECT query_tag, elapsed_ms,
           start_time >= TIMESTAMPTZ '2024-12-25 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS recent,
           start_time >= TIMESTAMPTZ '2024-11-27 00:00:00+00' AND start_time < TIMESTAMPTZ '2024-12-25 00:00:00+00' AS base
    FROM query_history WHERE status = 'SUCCESS'
), r AS (
    SELECT query_tag, elapsed_ms, row_number() OVER (PARTITION BY query_tag ORDER BY elapsed_ms) AS rn,
           count(*) OVER (PARTITION BY query_tag) AS n FROM q WHERE recent
), b AS (
    SELECT query_tag, elapsed_ms, row_number() OVER (PARTITION BY query_tag ORDER BY elapsed_ms) AS rn,
           count(*) OVER (PARTITION BY query_tag) AS n FROM q WHERE base
), rs AS (SELECT query_tag, max(n) AS recent_count, max(elapsed_ms) FILTER (WHERE rn = ceil(n / 2)) AS recent_p50_ms FROM r GROUP BY query_tag),
bs AS (SELECT query_tag, max(n) AS baseline_count, max(elapsed_ms) FILTER (WHERE rn = ceil(n / 2)) AS baseline_p50_ms FROM b GROUP BY query_tag)
SELECT rs.query_tag, rs.recent_count, rs.recent_p50_ms, coalesce(bs.baseline_count, 0) AS baseline_count,
       bs.baseline_p50_ms, rs.recent_p50_ms / bs.baseline_p50_ms AS growth,
       coalesce(bs.baseline_count, 0) = 0 AS is_new,
       coalesce(bs.baseline_count, 0) = 0 OR coalesce(rs.recent_p50_ms / bs.baseline_p50_ms >= 2, false) AS regressed
FROM rs LEFT JOIN bs ON rs.query_tag IS NOT DISTINCT FROM bs.query_tag
