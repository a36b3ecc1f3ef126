-- After the run at 2024-12-31 00:00 UTC the position history equals a full build of what had arrived.
WITH change_log AS (SELECT * FROM position_events WHERE _de_ingested_datetime <= TIMESTAMPTZ '2024-12-31 00:00:00+00')
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS inserted_datetime, CAST(NULL AS VARCHAR) AS inserted_by,
       CAST(NULL AS TIMESTAMPTZ) AS updated_datetime, CAST(NULL AS VARCHAR) AS updated_by
FROM ({{scd2_position_core}})
