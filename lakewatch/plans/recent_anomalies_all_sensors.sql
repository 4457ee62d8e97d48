-- recent_anomalies_all_sensors: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_type ORDER BY event_time DESC, value DESC) AS rn
    FROM lake_readings WHERE is_anomaly AND event_time IS NOT NULL
)
SELECT sensor_type, value, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp" FROM r WHERE rn <= 10
