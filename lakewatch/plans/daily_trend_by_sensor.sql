-- daily_trend_by_sensor: DuckDB statement of what the job returns, over the tables as views of the same names.
SELECT sensor_type, year, month, day, avg(value) AS avg_value,
       CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomaly_count
FROM lake_readings WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
