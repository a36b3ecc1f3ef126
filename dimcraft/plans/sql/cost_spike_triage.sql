-- Warehouse and tag pairs ranked by last week's credits above their average weekly use in the prior four weeks.
WITH g AS (
    SELECT warehouse_name, query_tag,
           coalesce(sum(credits_used) FILTER (WHERE start_time >= TIMESTAMPTZ '2024-12-25 00:00:00+00'
                                                AND start_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'), 0) AS recent_credits,
           coalesce(sum(credits_used) FILTER (WHERE start_time >= TIMESTAMPTZ '2024-11-27 00:00:00+00'
                                                AND start_time < TIMESTAMPTZ '2024-12-25 00:00:00+00'), 0) / 4 AS baseline_weekly_credits
    FROM query_history
    WHERE start_time >= TIMESTAMPTZ '2024-11-27 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY recent_credits - baseline_weekly_credits DESC, warehouse_name NULLS LAST,
                                        query_tag NULLS LAST) AS INTEGER) AS rank,
       warehouse_name, query_tag, recent_credits, baseline_weekly_credits,
       recent_credits - baseline_weekly_credits AS excess
FROM g ORDER BY rank LIMIT 10
