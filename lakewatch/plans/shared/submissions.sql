-- Posted readings with the outcome of their checks, and the accepted ones as wire readings.
parsed AS (
    SELECT request_id, received_at, body, CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM submissions
),
fields AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys,
           json_extract_string(j, '$.sensor') AS sensor_text,
           json_type(j, '$.value') AS value_type,
           json_extract_string(j, '$.value') AS value_text,
           json_extract_string(j, '$.unit') AS unit_text
    FROM parsed
),
checks AS (
    SELECT f.*,
        CASE WHEN keys IS NULL OR len(keys) = 0 THEN 'invalid_json'
             WHEN NOT list_contains(keys, 'sensor') OR NOT list_contains(keys, 'value') THEN 'missing_field'
             WHEN r.sensor IS NULL THEN 'unknown_sensor'
             WHEN value_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN NULL
             WHEN value_type = 'VARCHAR'
                  AND regexp_full_match(value_text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                  AND NOT isinf(TRY_CAST(trim(value_text) AS DOUBLE)) THEN NULL
             ELSE 'not_a_number'
        END AS reason,
        r.valid_min, r.valid_max
    FROM fields f LEFT JOIN sensor_rules r ON f.sensor_text = r.sensor
),
outcomes AS (
    SELECT *, CAST(CASE WHEN reason IS NULL THEN 201
                        WHEN reason IN ('invalid_json', 'missing_field') THEN 400 ELSE 422 END AS INTEGER) AS status
    FROM checks
),
normalized AS (
    SELECT request_id, sensor_text AS sensor, TRY_CAST(trim(value_text) AS DOUBLE) AS value,
           CASE WHEN list_contains(keys, 'unit') THEN unit_text ELSE '' END AS unit,
           CAST(epoch_us(received_at) // 1000 AS BIGINT) AS "timestamp", 'api' AS source, false AS anomaly,
           valid_min, valid_max
    FROM outcomes WHERE status = 201
)
