-- Records decoded, checked against the rules and, where valid, shaped as curated rows.
rec AS (
    SELECT "partition", "offset", key, value AS record_value, "timestamp" AS kafka_ts,
           regexp_replace(decode(value), '(:\s*)NaN(\s*[,}])', '\1"__nan__"\2', 'g') AS s
    FROM sensor_records
),
parsed AS (
    SELECT *, CASE WHEN json_valid(s) THEN s::JSON END AS j FROM rec
),
obj AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM parsed
),
decoded AS (
    SELECT "partition", "offset", key, record_value, kafka_ts, is_object,
        CASE WHEN is_object AND json_type(j, '$.sensor') = 'VARCHAR' THEN json_extract_string(j, '$.sensor') END AS sensor,
        CASE WHEN NOT is_object THEN NULL
             WHEN json_type(j, '$.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.value') AS DOUBLE)
             WHEN json_type(j, '$.value') = 'VARCHAR' AND json_extract_string(j, '$.value') = '__nan__' THEN CAST('NaN' AS DOUBLE)
        END AS value,
        CASE WHEN is_object AND json_type(j, '$.unit') = 'VARCHAR' THEN json_extract_string(j, '$.unit') END AS unit,
        CASE WHEN is_object AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp",
        CASE WHEN is_object AND json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source,
        CASE WHEN is_object AND json_type(j, '$.anomaly') = 'BOOLEAN' THEN CAST(json_extract(j, '$.anomaly') AS BOOLEAN) END AS anomaly
    FROM obj
),
timed AS (
    SELECT *, CASE WHEN "timestamp" BETWEEN -62135596800000 AND 253402300799999
                   THEN timezone('UTC', make_timestamp("timestamp" * 1000)) END AS event_time
    FROM decoded
),
ruled AS (
    SELECT t.*, r.sensor AS rule_sensor, r.unit AS rule_unit, r.valid_min, r.valid_max,
           r.anomaly_below, r.anomaly_above
    FROM timed t LEFT JOIN sensor_rules r ON t.sensor = r.sensor
),
checked AS (
    SELECT *,
        coalesce(rule_sensor IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
                 AND value BETWEEN valid_min AND valid_max, false) AS is_valid,
        coalesce(value < anomaly_below, false) OR coalesce(value > anomaly_above, false) AS is_anomaly_detected,
        CASE WHEN NOT is_object THEN 'unparseable'
             WHEN rule_sensor IS NULL THEN 'unknown_sensor'
             WHEN value IS NULL THEN 'missing_value'
             WHEN isnan(value) OR NOT (value BETWEEN valid_min AND valid_max) THEN 'out_of_range'
        END AS reason
    FROM ruled
),
valid AS (
    SELECT * FROM checked WHERE is_valid
),
curated AS (
    SELECT sensor AS sensor_type, value, unit, event_time, is_anomaly_detected AS is_anomaly, source,
           CAST(year(event_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
           CAST(day(event_time AT TIME ZONE 'UTC') AS INTEGER) AS day,
           kafka_ts
    FROM valid
)
