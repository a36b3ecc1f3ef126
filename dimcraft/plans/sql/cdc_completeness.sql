-- Declared against landed changes per source system and manifest day.
WITH m AS (SELECT DISTINCT * FROM batch_manifests),
l AS (SELECT _de_batch_id AS batch_id, max(source_system) AS source_system, count(*) AS landed_rows
      FROM employee_events GROUP BY _de_batch_id),
declared AS (
    SELECT m.source_system, CAST(m.sent_at AT TIME ZONE 'UTC' AS DATE) AS batch_date,
           sum(m.declared_rows) AS declared_rows, coalesce(sum(l.landed_rows), 0) AS landed_rows
    FROM m LEFT JOIN l ON m.batch_id = l.batch_id GROUP BY ALL
),
orphan AS (
    SELECT l.source_system, CAST(NULL AS DATE) AS batch_date, 0 AS declared_rows, sum(l.landed_rows) AS landed_rows
    FROM l WHERE l.batch_id NOT IN (SELECT batch_id FROM m) GROUP BY l.source_system
)
SELECT source_system, batch_date, declared_rows, landed_rows, declared_rows - landed_rows AS missing_rows,
       CASE WHEN declared_rows <> 0 THEN landed_rows / declared_rows END AS completeness
FROM (SELECT * FROM declared UNION ALL SELECT * FROM orphan)
