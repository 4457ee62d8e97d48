-- sensor_profile_deduped: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH deduped AS (
    SELECT sensor_type, source, event_time, value, any_value(is_anomaly) AS is_anomaly
    FROM lake_readings GROUP BY sensor_type, source, event_time, value
)
SELECT sensor_type, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS stddev_value, 100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate_pct FROM deduped GROUP BY 1
