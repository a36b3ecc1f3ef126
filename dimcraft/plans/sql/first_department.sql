-- Each key's earliest version: valid_from, then valid_to with NULL last.
SELECT employee_id, department, valid_from FROM ({{scd2_full_refresh}})
QUALIFY row_number() OVER (PARTITION BY employee_id
                           ORDER BY valid_from, valid_to NULLS LAST, full_name NULLS FIRST,
                                    department NULLS FIRST, salary NULLS FIRST) = 1
