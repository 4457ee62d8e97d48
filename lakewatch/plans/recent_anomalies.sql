-- recent_anomalies: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT value, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp" FROM lake_readings
WHERE sensor_type = 'temperature' AND is_anomaly AND event_time IS NOT NULL
ORDER BY event_time DESC, value DESC LIMIT 10
