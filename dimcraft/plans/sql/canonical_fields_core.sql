-- Canonical fields of located payloads (CTE `located`: landing_id, source_team, received_at, key_field,
-- op_field, ts_field, payload, parent), read by JSON type.
WITH f AS (
    SELECT landing_id, source_team, received_at,
           CASE WHEN json_type(payload, '$.' || key_field) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(payload, '$.' || key_field) AS BIGINT)
                WHEN json_type(parent, '$.' || key_field) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(parent, '$.' || key_field) AS BIGINT) END AS employee_id,
           CASE WHEN json_type(payload, '$.full_name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(payload, '$.full_name') END AS full_name,
           CASE WHEN json_type(payload, '$.department') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(payload, '$.department') END AS department,
           CASE WHEN json_type(payload, '$.salary') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(payload, '$.salary') AS BIGINT)
                WHEN json_type(payload, '$.salary') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(payload, '$.salary'), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+')
                THEN TRY_CAST(replace(json_extract_string(payload, '$.salary'), ',', '') AS BIGINT) END AS salary,
           CASE WHEN json_type(payload, '$.phone') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(payload, '$.phone') END AS phone,
           CASE WHEN json_type(payload, '$.address.street') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(payload, '$.address.street') END AS street,
           CASE WHEN json_type(payload, '$.address.city') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(payload, '$.address.city') END AS city,
           CASE WHEN json_type(payload, '$.address.state') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(payload, '$.address.state') END AS state,
           CASE WHEN json_type(payload, '$.address.postal_code') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(payload, '$.address.postal_code') END AS postal_code,
           CASE WHEN json_type(payload, '$.' || op_field) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                THEN json_extract_string(payload, '$.' || op_field) END AS event_type,
           trim(json_extract_string(payload, '$.' || ts_field)) AS ts_text
    FROM located
)
SELECT landing_id, source_team, employee_id, full_name, department, salary, phone, street, city, state,
       postal_code, event_type,
       TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
                     THEN regexp_replace(ts_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ', '\1T')
                     ELSE regexp_replace(ts_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ', '\1T') || 'Z' END
                AS TIMESTAMPTZ) AS source_ts,
       received_at AS _de_ingested_datetime
FROM f
