-- Five-minute windows over the relation curated.
win AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AS ws,
           sensor_type, value, is_anomaly
    FROM curated WHERE event_time IS NOT NULL
),
windows AS (
    SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end,
           sensor_type, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
           CAST(count(value) AS BIGINT) AS observation_count,
           CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomaly_count,
           CAST(year(ws) AS INTEGER) AS year, CAST(month(ws) AS INTEGER) AS month, CAST(day(ws) AS INTEGER) AS day
    FROM win GROUP BY ws, sensor_type
)
