-- ingest_sensor_profile: DuckDB statement of what the job returns, over the tables as views of the same names.
WITH {readings}
SELECT sensor_type, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS stddev_value, 100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate_pct FROM curated GROUP BY 1
