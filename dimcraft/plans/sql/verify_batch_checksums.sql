-- Each batch's declared checksum against the sum of its landed rows' hashes.
WITH l AS (
    SELECT _de_batch_id AS batch_id, count(*) AS landed_rows,
           sum(CAST('0x' || substr(md5(concat_ws('|', CAST(employee_id AS VARCHAR), coalesce(full_name, ''),
               coalesce(department, ''), coalesce(CAST(salary AS VARCHAR), ''), coalesce(_de_source_operation, ''),
               CAST(epoch_us(_de_source_datetime) AS VARCHAR))), 1, 8) AS BIGINT)) AS landed_checksum
    FROM employee_events GROUP BY ALL
), d AS (SELECT DISTINCT * FROM batch_checksums)
SELECT batch_id, coalesce(landed_rows, 0) AS landed_rows, row_checksum AS declared_checksum,
       CAST(coalesce(landed_checksum, 0) AS BIGINT) AS landed_checksum,
       CASE WHEN row_checksum IS NULL THEN 'missing_checksum' WHEN landed_rows IS NULL THEN 'not_landed'
            WHEN row_checksum <> landed_checksum THEN 'mismatch' ELSE 'ok' END AS status
FROM l FULL JOIN d USING (batch_id)
