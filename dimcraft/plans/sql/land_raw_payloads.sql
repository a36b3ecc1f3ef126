-- Raw documents with ingest time, whether the body is exactly one JSON object, and the envelope kind.
WITH r AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_json FROM raw_payloads
)
SELECT landing_id, source_team, file_name, received_at AS _de_ingested_datetime, body, is_json,
       CASE WHEN NOT is_json THEN NULL
            WHEN json_exists(body, '$.resource') THEN 'v1'
            WHEN json_type(body, '$.event_version') = 'VARCHAR' AND json_extract_string(body, '$.event_version') = 'v2'
                 AND json_type(body, '$.event_payload') = 'OBJECT' THEN 'v2'
       END AS envelope
FROM r
