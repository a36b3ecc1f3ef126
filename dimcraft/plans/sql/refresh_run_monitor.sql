-- Refresh runs with their usual scan (mean of the week before) and the runs of the same tag they overlap.
WITH r AS (
    SELECT *, start_time + to_microseconds(elapsed_ms * 1000) AS end_time FROM query_history
    WHERE query_tag IN ('dim_employee_refresh', 'dim_history_refresh')
), u AS (
    SELECT a.query_id,
           avg(b.bytes_scanned) FILTER (WHERE b.status = 'SUCCESS' AND b.start_time >= a.start_time - INTERVAL 7 DAY
                                          AND b.start_time < a.start_time) AS usual_bytes,
           count(*) FILTER (WHERE a.query_id <> b.query_id AND greatest(a.start_time, b.start_time) < least(a.end_time, b.end_time))
               AS overlapping_runs
    FROM r a JOIN r b USING (query_tag) GROUP BY a.query_id
)
SELECT query_id, query_tag, start_time, bytes_scanned, usual_bytes,
       CASE WHEN usual_bytes <> 0 THEN bytes_scanned / usual_bytes END AS scan_growth, overlapping_runs
FROM r JOIN u USING (query_id)
