-- source_activity: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT source, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT sensor_type) AS BIGINT) AS sensor_kinds,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate_pct,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM lake_readings GROUP BY source
