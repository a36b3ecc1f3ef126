-- Busy time, peak and contention per warehouse and hour: state between neighbouring start and end points, counted from the queries.
WITH q AS (
    SELECT warehouse_name, epoch_us(start_time) AS a, epoch_us(start_time) + elapsed_ms * 1000 AS b,
           coalesce(query_tag IN ('dim_employee_refresh', 'dim_history_refresh'), false) AS refresh
    FROM query_history WHERE elapsed_ms > 0
), parts AS (
    SELECT warehouse_name, h, greatest(a, h * 3600000000) AS a, least(b, (h + 1) * 3600000000) AS b, refresh
    FROM (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM q)
), points AS (
    SELECT warehouse_name, h, t, lead(t) OVER (PARTITION BY warehouse_name, h ORDER BY t) AS u
    FROM (SELECT warehouse_name, h, a AS t FROM parts UNION SELECT warehouse_name, h, b FROM parts)
), pieces AS (
    SELECT x.warehouse_name, x.h, x.t, x.u, count(*) AS n, count(*) FILTER (WHERE p.refresh) AS r
    FROM points x JOIN parts p ON p.warehouse_name = x.warehouse_name AND p.h = x.h AND p.a <= x.t AND p.b > x.t
    GROUP BY ALL
)
SELECT warehouse_name, make_timestamptz(h * 3600000000) AS hour, sum(u - t) / 1000000.0 AS busy_seconds, max(n) AS peak_queries,
       coalesce(sum(u - t) FILTER (WHERE r > 0 AND n > r), 0) / 1000000.0 AS contended_seconds
FROM pieces GROUP BY warehouse_name, h
